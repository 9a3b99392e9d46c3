"""The traffic-light dashboard of provincial indicators."""

import datetime

# First month of the dashboard and of every series exported for it.
DASHBOARD_START = datetime.date(2018, 12, 1)
