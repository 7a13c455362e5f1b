"""The daily report in tabular and HTML form, and the scheduled pipeline that produces it."""
