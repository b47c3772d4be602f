"""Traffic breakdowns based on a table of ordered classification rules maintained by site operators.

User agent rules match their ``needle`` as a substring, and IP rules match it as a prefix.
Matching is literal, and the matching rule with the lowest ``rule_id`` determines the class.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
)

from hitloom.functions import requests
from hitloom.functions.columns import first_match, alias_columns
from hitloom.functions.measures import REQUEST_COUNT, UNIQUE_VISITORS
from hitloom.operators.skew import join_lookup
from hitloom.operators.windows import with_window
from hitloom.settings import DEFAULTS, Settings
from hitloom.workspace import materialize

# Up to this many rules are inlined as one expression in the scan. Above this, a join is faster.
MAX_INLINE_RULES = 500

# Maximum length of the needle prefix used as the join key. Candidates are then checked against the full needle.
_JOIN_PREFIX_LENGTH = 16


@dataclass(frozen=True)
class _RuleField:
    name: str
    matches_anywhere: bool
    default_class: str

    @property
    def class_column(self) -> str:
        return f"{self.name}_class"

    def matches(self, needle: Column | str) -> Column:
        value = col(self.name)
        return (
            value.contains(needle)
            if self.matches_anywhere
            else value.startswith(needle)
        )


_RULE_FIELDS = (
    _RuleField("user_agent", True, requests.OTHER_BROWSER),
    _RuleField("ip", False, requests.EXTERNAL),
)


def with_classes(
    records: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add ``user_agent_class`` and ``ip_class``. Rules without a needle or for other fields are ignored."""
    valid_rules = rules.filter(
        (col("needle") != "") & col("field_name").isin([f.name for f in _RULE_FIELDS])
    )
    collected_rules = valid_rules.orderBy("rule_id").take(max_inline_rules + 1)
    for field in _RULE_FIELDS:
        if len(collected_rules) > max_inline_rules:
            records = _classify_by_join(
                records, valid_rules.filter(col("field_name") == field.name), field
            )
        else:
            field_rules = (
                rule for rule in collected_rules if rule.field_name == field.name
            )
            cases = (
                (field.matches(rule.needle), rule.class_name) for rule in field_rules
            )
            records = records.withColumn(
                field.class_column, first_match(cases, field.default_class)
            )
    return records


def _classify_by_join(
    records: DataFrame, rules: DataFrame, field: _RuleField
) -> DataFrame:
    """Classify each distinct value once by equi-joining its substrings to the needle prefixes."""
    value = col(field.name)
    keyed_rules = (
        rules.groupBy("needle")
        .agg(F.min(struct("rule_id", "class_name")).alias("rule"))
        .withColumn("anchor", left("needle", lit(_JOIN_PREFIX_LENGTH)))
    )
    prefix_lengths = keyed_rules.agg(collect_set(length("anchor"))).scalar()
    start_positions = sequence(
        lit(1), length(value) if field.matches_anywhere else lit(1)
    )
    substrings = (
        records.filter(value != "")
        .select(value)
        .distinct()
        .select(
            value,
            explode(start_positions).alias("start"),
            prefix_lengths.alias("lengths"),
        )
        .select(value, "start", explode("lengths").alias("length"))
        .select(value, substr(value, "start", "length").alias("anchor"))
    )
    class_lookup = (
        substrings.join(keyed_rules, "anchor")
        .filter(field.matches(col("needle")))
        .groupBy(value)
        .agg(F.min("rule")["class_name"].alias(field.class_column))
    )
    # The join key may be skewed: a single user agent or IP can account for most rows.
    classified = join_lookup(
        records, materialize(class_lookup), [field.name], records.columns
    )
    return classified.fillna({field.class_column: field.default_class})


def by_custom_class(
    records: DataFrame, rules: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute request count, average response size and distinct IPs per window, rule field and class.

    Rule matching is far more expensive than counting, so requests are pre-aggregated by client.
    """
    clients = (
        with_window(records, settings.window)
        .groupBy("window_start", "ip", "user_agent")
        .agg(
            *alias_columns(
                requests=REQUEST_COUNT, sized="count(bytes)", sent="sum(double(bytes))"
            )
        )
    )
    class_structs = (
        struct(*alias_columns(field_name=lit(f.name), class_name=col(f.class_column)))
        for f in _RULE_FIELDS
    )
    return (
        with_classes(clients, rules)
        .select("*", inline(array(*class_structs)))
        .groupBy("window_start", "field_name", "class_name")
        .agg(
            *alias_columns(
                request_count="sum(requests)",
                avg_bytes="try_divide(sum(sent), sum(sized))",
                unique_ips=UNIQUE_VISITORS,
            )
        )
    )
