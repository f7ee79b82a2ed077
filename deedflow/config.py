"""Settings whose defaults fix the numbers the dashboards report.

Every value here is a parameter elsewhere; these are only the defaults.
"""

from __future__ import annotations

# Separator count at which a line is read as the current record layout;
# lines with fewer separators use the archived layout.
CURRENT_LAYOUT_MIN_SEPARATORS = 24

# Names of the two record layouts, as stored in the file_format column.
CURRENT_LAYOUT = "current_2001_to_present"
ARCHIVED_LAYOUT = "archived_1990_to_2001"

# 1-based field positions per layout: (current, archived). None means the
# layout has no such field and the column is always NULL there.
FIELD_POSITIONS: dict[str, tuple[int | None, int | None]] = {
    "district_code": (2, 2),
    "property_id": (3, 5),
    "sale_counter": (4, None),
    "property_name": (6, None),
    "unit_number": (7, 6),
    "house_number": (8, 7),
    "street_name": (9, 8),
    "suburb": (10, 9),
    "post_code": (11, 10),
    "area_text": (12, 14),
    "area_type": (13, 15),
    "contract_date_text": (14, 11),
    "settlement_date_text": (15, None),
    "price_text": (16, 12),
    "land_description": (None, 13),
    "dimensions": (None, 16),
    "zone_code": (17, 18),
    "nature_of_property": (18, None),
    "primary_purpose": (19, None),
    "strata_lot_number": (20, None),
    "sale_code": (22, None),
    "percent_text": (23, None),
    "dealing_number": (24, None),
}

# Fields that keep an empty piece as '' instead of turning it into NULL.
KEEP_EMPTY_FIELDS = frozenset({"district_code"})

# Date patterns: current layout YYYYMMDD, archived layout D/M/YYYY.
CURRENT_DATE_PATTERN = "yyyyMMdd"
ARCHIVED_DATE_PATTERN = "d/M/yyyy"

# State label written between suburb and postcode in a postal address.
STATE_LABEL = "NSW"

# Percent interest assumed when a current-layout line leaves it empty.
FULL_INTEREST_PERCENT = 100

# Dashboard filter defaults: first sale year, the postcode range and the
# two property types. The last default year is the as_of year.
FIRST_SALE_YEAR = 1990
POSTCODE_RANGE = (2000, 3000)
PROPERTY_TYPES = ("House", "Unit")

# Top-k sizes and the chart price cap.
TOP_SUBURBS = 10
RECENT_SALES = 50
PRICE_CAP = 3_000_000.0

# Rank error allowed to the approximate medians, as a fraction of the cell
# size, and the percentile_approx accuracy that meets it with room to spare.
APPROX_RANK_ERROR = 0.01
APPROX_ACCURACY = 10_000

# Salts that spread each (year, type) key of the per-request cell join over
# several tasks; the (filter, year, type) side is copied once per salt.
SELECTION_SALTS = 8

# Download planner: first yearly archive and the default mode.
FIRST_ARCHIVE_YEAR = 1990
DEFAULT_MANIFEST_MODE = "last_week"
MANIFEST_MODES = ("full", "last_week")
DEFAULT_FEED_URL = "https://sales-feed.example/"

# Rows in one batch that the archive walker hands to Spark.
LINE_BATCH_ROWS = 20_000
