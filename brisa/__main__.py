"""Entry point for ``python -m brisa`` and ``spark-submit``."""

from brisa.cli import main

if __name__ == "__main__":
    main()
