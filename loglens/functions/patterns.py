"""Regular expressions that split a Common Log Format line into fields.

Each field is searched for on its own in the whole line and the first
(leftmost, greedy) match wins, so a damaged field never blanks the others.
The patterns use Java regex defaults as Spark evaluates them: ``\\d`` is
0-9, ``\\w`` is an ASCII letter, digit or underscore, ``\\s`` is ASCII white
space and ``\\S`` anything else.
"""

# Field patterns of a Common Log Format line, group 1 (groups 1-3 for the
# request) is the field:
#   host:     first token, holding a dot with one character before it and two after
#   time:     bracketed dd/Mon/yyyy:HH:mm:ss with a negative UTC offset
#   request:  quoted "METHOD ENDPOINT PROTOCOL", the protocol may be missing
#   status:   first three-digit token with white space on both sides
#   size:     digits after white space that end the line
# Host and request are written so that a line of any content is read in linear time: a token is
# taken whole, after its first dot (host) or up to its first quote (request) has settled what it can be.
HOST_PATTERN = r"^((?=\S[^\s.]*\.\S\S)\S++)\s"
TIME_PATTERN = r"\[(\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d -\d{4})\]"
REQUEST_PATTERN = r"(?<!\S)[^\s\"]*+\"(\S++)\s(\S+)(?:\s+(\S*)\"|\")"
STATUS_PATTERN = r"\s(\d{3})\s"
CONTENT_SIZE_PATTERN = r"\s(\d+)\z"

# English month abbreviations as written in log times, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Fixed shape of a log time text: day, any character, three month letters,
# any character, year, then hour, minute and second each after any character.
# Only the positions read as digits are checked; the offset after position 20
# is ignored.
TIME_SHAPE_PATTERN = r"(?s)^[0-9]{2}.{5}[0-9]{4}.[0-9]{2}.[0-9]{2}.[0-9]{2}"
