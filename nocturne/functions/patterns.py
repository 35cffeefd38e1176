"""Regular expressions used to read sleep notes (Java regex syntax).

Note labels are matched ignoring case and unanchored: the first occurrence
anywhere wins, even inside a longer word. Notes are lower-cased once before
matching, so the label patterns below are written in lower case and matched
case-sensitively: a pattern that starts with a literal word then runs as a
fast substring search instead of a case-folding scan of every character.
"""

# Characters that count as whitespace when stripping names and notes and when
# skipping separators: the ASCII controls \t \n \v \f \r, the file/group/record/
# unit separators, space, next-line, no-break space, the Unicode spaces
# U+1680, U+2000..U+200A, line and paragraph separators U+2028/U+2029, narrow
# no-break space U+202F, medium mathematical space U+205F and ideographic
# space U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as the inside of a regex character class.
_WS_BODY = r"\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WS = f"[{_WS_BODY}]"
# A run of colons and whitespace (newlines included) after a label.
SEP = f"[:{_WS_BODY}]"

# Date field: rest of the line after "Date" and any separators.
DATE_FIELD = rf"date{SEP}*([^\n\r]+)"
# Dash variants folded to '-' before splitting a date range:
# en dash, em dash, minus sign.
DATE_DASHES = "[–—−]"
# The first two parts of a date field split on '-' with blank parts dropped:
# a part is a run without '-' that has a non-space character; separators
# between parts are any mix of dashes and whitespace.
_PART = rf"[^-]*[^-{_WS_BODY}]"
DATE_PARTS = rf"^[-{_WS_BODY}]*({_PART})(?:{WS}*-[-{_WS_BODY}]*({_PART}))?"
# First part of a date field: month/day with an optional 2-4 digit year.
DATE_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})(?:/([0-9]{2,4}))?$"
# Year closing the second part of a range ("/2025", "/25").
DATE_SECOND_YEAR = rf"/([0-9]{{2,4}}){WS}*$"
# Full month/day/year second part (used by the corrected date reading).
DATE_SECOND_FULL = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2,4})$"

# Main clock lines: from the label to the end of the line.
START_LINE = r"start time[^\n]*"
END_LINE = r"end time[^\n]*"

# Clock time on a line: 1-2 digits, colon, 2 digits.
CLOCK_TIME = r"([0-9]{1,2}:[0-9]{2})"
# AM / PM token, each letter optionally followed by a dot.
_TOKEN = r"[ap]\.?m\.?"
_LINE_WS = rf"(?:(?!\n){WS})"
# First letter of a line's AM / PM token. The first of these that the line has counts:
# (1) the token right after a ticked box such as "(x)", "[X]", "{ x }",
# (2) the first whole-word token after the clock time,
# (3) the first whole-word token anywhere on the line.
LINE_PERIOD = (
    rf"(?:[^\n]*?[(\[{{]{_LINE_WS}*x{_LINE_WS}*[)\]}}]{_LINE_WS}*(?={_TOKEN})"
    rf"|[^\n]*?{CLOCK_TIME.strip('()')}[^\n]*?\b(?={_TOKEN}\b)"
    rf"|[^\n]*?\b(?={_TOKEN}\b))([ap])"
)
LINE_TIME = rf"[^\n]*?{CLOCK_TIME}"


# A piece read from every start / end line of a text at once: the pattern matches once
# per line (from the label to the end of the line), with group 1 the piece or '' when
# the line has none, so the arrays of several pieces line up.
def each_line(label: str, piece: str) -> str:
    return rf"{label}(?:{piece})?[^\n]*"


# Stated interruption count: the double-P misspelling first, then the
# correct spelling with an optional " TOTAL" and '#'.
COUNT_MISSPELT = rf"interupptions total #{WS}*:*{WS}*([0-9]+)"
COUNT_LABEL = rf"interruptions(?: total)?{WS}*#?{WS}*:*{WS}*([0-9]+)"

# Stated totals.
HOURS = rf"hours{SEP}*([0-9]+)"
MINUTES = rf"minutes{SEP}*([0-9]+)"

# Interruption section header: INTE, R+, U, optional P, TION, optional S,
# whitespace, TOTAL, optional whitespace, '#'.
SECTION_HEADER = rf"inter+up?tions?{WS}+total{WS}*#"
# Text after the header's line, and text after the first end line.
AFTER_SECTION_HEADER = rf"(?s)inter+up?tions?{WS}+total{WS}*#[^\n]*(.*)"
AFTER_END_LINE = r"(?s)end time[^\n]*(.*)"

# Numbers as typed in parsed rows: sign, digits with optional fraction (or a
# fraction alone), optional exponent.
NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Timestamps accepted in parsed rows.
TS_ISO_SPACE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(?:\.([0-9]+))?)?$"
)
TS_ISO_T = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"
TS_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
TS_US_24H = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
TS_US_12H = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) (AM|PM)$"

# Output slugs: every run of characters other than ASCII letters, digits,
# '_', '.', '-' becomes '_'.
SLUG_RUN = r"[^A-Za-z0-9_.\-]+"

# Values of a CSV cell that read as missing.
NA_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
