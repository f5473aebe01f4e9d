"""Names shared across the library: the contact record, rule types and severities."""

# The nine text fields of a contact record, in file order.
CONTACT_FIELDS = (
    "name",
    "email",
    "phone",
    "company",
    "job",
    "price",
    "quantity",
    "order_date",
    "ship_date",
)

# Rule types a rule record may carry.
RULE_TYPES = (
    "not_null",
    "unique",
    "regex",
    "format",
    "range_check",
    "outlier",
    "cross_column",
    "correlation_check",
    "sql",
)

# Rule types that flag single rows; the others are judged on the whole set.
ROW_LEVEL_TYPES = ("not_null", "regex", "format", "range_check", "outlier", "cross_column", "sql")
DATASET_LEVEL_TYPES = ("unique", "correlation_check")

# Rule types that compare values numerically or as dates and so need a cast of text.
CAST_TYPES = ("range_check", "outlier", "cross_column", "correlation_check")

SEVERITIES = ("low", "medium", "high")

# Rule category per rule type, used when the library proposes rules.
CATEGORY_OF = {
    "not_null": "Basic Data Quality",
    "unique": "Basic Data Quality",
    "regex": "Semantic Integrity",
    "format": "Formatting",
    "range_check": "Logical Checks",
    "outlier": "Logical Checks",
    "cross_column": "Logical Checks",
    "correlation_check": "Logical Checks",
    "sql": "Logical Checks",
}


def default_threshold(rule_type):
    """Share of failing rows a rule tolerates when none is stated."""
    return 0.0 if rule_type == "unique" else 0.05
