"""The line grammar of web-server logs, as Java regular expressions.

A line is a request when its whole text matches ``LINE_PATTERN``::

    HOST- - [TIME]<whitespace>"METHOD TARGET<anything>" STATUS SIZE

Every repetition is greedy, ``.`` stops at line terminators (``\\n``, ``\\r``,
U+0085, U+2028, U+2029) and ``\\s`` is ``[ \\t\\n\\x0B\\f\\r]``, which is how
``java.util.regex`` reads these patterns by default.  The host may be empty or
hold spaces, the request may lack a protocol or carry extra tokens, and the
size may be ``-``.  A named user, trailing blanks or referrer/agent fields
after the size make the line malformed: this is the common log format with
anonymous users only.
"""

# Whole-line request grammar: host, time, method, target, status and size captures.
LINE_PATTERN = r'\A(.*)- - \[(.*)\]\s+"(\S+) (\S+).*" ([0-9]+) ([0-9-]+)\z'

# Matches the same lines as LINE_PATTERN, but never retries the first `- - [`
# marker.  Testing it first keeps lines made of many markers, which LINE_PATTERN
# would search for seconds, from reaching it.
CANDIDATE_PATTERN = r'\A(?>.*?- - \[).*\]\s+"\S+ \S+.*" [0-9]+ [0-9-]+\z'

# The end of every line that matches.  Lines with more fields after the size
# fail it at once; CANDIDATE_PATTERN tries all ways to split their request first.
ENDING_PATTERN = r'" [0-9]+ [0-9-]+\z'

# Leading day/month/year of the time text, read leniently: blanks before each
# field, a 1-4 digit day and year, any month word; the time and offset after
# the year are ignored.
DAY_PATTERN = r"\A[ \t]*([0-9]{1,4})/[ \t]*([A-Za-z]+)/[ \t]*([0-9]{1,4})(?:[^0-9]|\z)"

# English month names, full and three-letter, matched case-insensitively.
MONTH_NUMBERS = {
    "jan": 1, "january": 1,
    "feb": 2, "february": 2,
    "mar": 3, "march": 3,
    "apr": 4, "april": 4,
    "may": 5,
    "jun": 6, "june": 6,
    "jul": 7, "july": 7,
    "aug": 8, "august": 8,
    "sep": 9, "september": 9,
    "oct": 10, "october": 10,
    "nov": 11, "november": 11,
    "dec": 12, "december": 12,
}

# Characters stripped from both ends of every capture: U+0000 to U+0020.
TRIM_CHARACTERS = "".join(chr(c) for c in range(0x21))
