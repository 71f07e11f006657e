"""Preset values for the Dutch election data set.

Every operator takes these as parameters; this module only gathers the
defaults in one place.
"""

from __future__ import annotations

import datetime as dt

# Country filter of the search-platform creative list and the country name
# that marks all-inclusive geographic targeting.
COUNTRY_CODE = "NL"
COUNTRY_NAME = "Netherlands"

# First days of the periods the reports cover.
LIBRARY_SINCE = dt.date(2020, 9, 1)
SEARCH_SINCE = dt.date(2020, 9, 6)
SNAP_SINCE = dt.date(2020, 9, 1)
DAILY_REPORTS_SINCE = dt.date(2020, 12, 2)

# The 90-day report that supplies the opening balance of cumulative spend,
# and the backfilled period before it (divided by 90 days).
BASELINE_REPORT_DATE = dt.date(2020, 12, 1)
BACKFILL_START = dt.date(2020, 9, 1)
BACKFILL_DAYS = 90

# Parties that get an opening balance of zero whether or not they appear in
# the 90-day report.
SEED_PARTIES = ("Stem1", "Vonk", "Nieuw21", "55Plus")

# Search-platform advertiser names replaced by their short party labels.
SEARCH_ALIASES = {
    "Christen Midden Beweging": "Christen Midden",
    "SV (Socialistisch Verbond)": "SV",
    "Partij Voor Werk": "PVW",
    "Koers Nederland": "Koers",
}

# Impression bucket labels of the search platform and their numeric bounds;
# any other label counts as 0 to 0.
IMPRESSION_BUCKETS = {
    "≤ 10k": (1.0, 10000.0),
    "10k-100k": (10000.0, 100000.0),
    "100k-1M": (100000.0, 1000000.0),
    "1M-10M": (1000000.0, 10000000.0),
}

# Targeting texts that mean "everyone".
ALL_GENDERS = ("Male", "Female")
ALL_AGES = "18-24, 25-34, 35-44, 45-54, 55-64, ≥65"
GEO_ALL_MIN_COMMAS = 11

# Audience cells whose gender or age contains one of these are left out.
AUDIENCE_EXCLUDED = ("unknown", "13-17", "All")

# Number of regions that count as domestic, and a region spelled in English
# in the breakdowns that the region table spells in Dutch.
DOMESTIC_REGION_COUNT = 12
REGION_RENAMES = {"North Brakant": "Noord-Brakant"}

# A lower bound of exactly zero is replaced by this amount.
ZERO_FLOOR = 0.01

# Censored report amounts: "at most 100" shown as a four-character text.
CENSORED_VALUE = 100.0
CENSORED_DAILY_ESTIMATE = 50.0

# Text statistics: parties left out of word counts, the token pattern that
# keeps dotted host names and numbers whole, and the size of each top list.
TEXT_EXCLUDED_PARTIES = ("Vrijdenkers (VD)", "Samen")
TOKEN_PATTERN = r"[\p{L}\p{N}_]+(?:[.'’][\p{L}\p{N}_]+)*"
TOP_TERMS = 10

# Approximate medians are at most one in this many ranks off.
APPROX_MEDIAN_ACCURACY = 10000

# Attribution rules become one expression, which can't hold more than this.
MAX_RULES = 1000

# Short forms of long age-targeting labels, as charts show them.
COMPACT_AGES = {
    "18-24, 25-34, 35-44, 45-54, 55-64": "18-65",
    "18-24, 35-44, 45-54, 55-64, ≥65": "18-24, 35-65+",
    "18-24, 45-54, 55-64, ≥65": "18-24, 45-65+",
    "25-34, 35-44, 45-54, 55-64, ≥65": "25-65+",
}

# Size parameter of reach summaries: quantiles are off by about 0.25% of the ranks.
REACH_SUMMARY_SIZE = 2048
