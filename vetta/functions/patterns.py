"""Regular expressions used by the semantic checks and detectors.

All patterns are Java regular expressions, evaluated by Spark's ``rlike``.
The anchored patterns end with ``\\z`` so that a trailing line feed is never
accepted; PHONE and COMPANY keep their ``$`` ending on purpose, as the loose
phone and company checks are defined with it.
"""

# Whole-value patterns of the semantic checks (Java regex syntax).
PHONE = r"^[0-9\s\+\-\(\)\.x]+$"
COMPANY = r"^[a-zA-Z0-9\s,\.\-&]+$"
EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
PERSON_NAME = r"^\p{L}[\p{L} .,'-]*\z"
JOB_TITLE = r"^\p{L}[\p{L}0-9 .,/&()'-]*\z"
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Unanchored patterns that find personal data inside free text.
EMAIL_IN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_IN = r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"

# Semantic type -> whole-value pattern of its detector.
TYPE_PATTERNS = {
    "email": EMAIL,
    "date": DATE,
    "number": NUMBER,
    "phone": PHONE,
    "company": COMPANY,
    "job_title": JOB_TITLE,
    "person_name": PERSON_NAME,
}
