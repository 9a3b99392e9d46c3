"""DataFrame operators shared across jobs.

To stay safe under data skew, plain windows and collected lists are used only for groups whose
size is bounded by the calendar or a classification, after duplicates have been aggregated away.
All other groups are aggregated with map-side combining or split into chunks (see `ordering`).
"""
