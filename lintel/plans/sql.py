"""DuckDB SQL fragments shared by the reference queries."""

_WHITESPACE_PATTERN = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"

TYPE_LIST = """['Villa', 'Duplex', 'Chalet', 'Apartment', 'Townhouse', 'Twinhouse', 'Cabin', 'Penthouse', 'Office',
    'Loft', 'Studio', 'Medical', 'Family House', 'Retail', 'Building']"""
TYPES_IN_TITLE = (
    f"list_filter({TYPE_LIST}, lambda name: contains(lower(title), lower(name)))"
)
TITLE_TYPE = f"coalesce({TYPES_IN_TITLE}[-1], 'Unknown')"

# Round half up to two decimal places using integer arithmetic.
PRICE_PER_SQM = """CASE WHEN area != 0 THEN sign(price) * sign(area)
    * ((abs(price::HUGEINT) * 200 + abs(area::HUGEINT)) // (abs(area::HUGEINT) * 2)) / 100 END"""

AREA_SEGMENT = """CASE WHEN area < 100 THEN 'Small (<100 SQM)' WHEN area <= 200 THEN 'Medium (100-200 SQM)'
    WHEN area <= 400 THEN 'Large (200-400 SQM)' ELSE 'Luxury / Mega (>400 SQM)' END"""


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_digits(expr: str) -> str:
    return f"translate({expr}, '٠١٢٣٤٥٦٧٨٩', '0123456789')"


def month(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr}, '%Y-%m')"
