"""Rule lists as JSON text: one list of records per feed.

A record has the fields of ``RECORD``; ``params`` lists the rule's parameters by
name and value. The order of records and keys, white space and unknown keys don't
matter, an absent key means null, and any text survives writing and reading.
"""

from pyspark.sql import functions as F

RECORD = {
    "rule_id": "string",
    "rule_category": "string",
    "rule_type": "string",
    "target_columns": "array<string>",
    "condition": "string",
    "evaluation_metric": "string",
    "threshold": "double",
    "severity": "string",
    "recommended_action": "string",
    "params": "array<struct<name:string,value:string>>",
}


def to_rule_lists(rules):
    """One row per feed: ``feed_id, rules``, the feed's rules as a JSON list in the order of their ids."""
    listed = F.array_sort(F.collect_list(F.struct(*RECORD)))
    return rules.groupBy("feed_id").agg(F.to_json(listed, {"ignoreNullFields": "false"}).alias("rules"))


def from_rule_lists(lists):
    """The rule table of JSON lists (``feed_id, rules``); text that is no list of records is an error."""
    fields = ",".join(f"{name}:{kind}" for name, kind in RECORD.items())
    records = F.from_json("rules", f"array<struct<{fields}>>", {"mode": "FAILFAST"})
    return lists.select("feed_id", F.inline(records))
