"""Match late payments to fee rules and select the rule with the highest precedence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from duebook.functions.sql import aliased_columns
from duebook.operators.joins import fits_broadcast, salted_join
from duebook.runtime import checkpointed

# Field order defines precedence: priority ascending with nulls last, then rule_id ascending.
_RULE_STRUCT = """struct(
    priority IS NULL AS unranked, priority, rule_id, min_days, max_days, flat_fee, pct_fee)"""

_MATCHING_RULES_EXPR = """filter(
    concat(coalesce(_regional, array()), coalesce(_general, array())),
    each -> coalesce(late_days >= each.min_days, true)
        AND coalesce(late_days <= each.max_days, true))"""


class RuleBook:
    """Fee rule lookup, pre-aggregated into one array per region and due month.

    Rules match on region, due month and a range of days late; a null rule field is a wildcard.
    Equi-joins attach two small arrays, regional and general, to each payment. This avoids join
    fan-out, so selecting the applicable rule needs no further aggregation.
    """

    def __init__(self, rules: DataFrame) -> None:
        rules_by_month = rules.selectExpr(
            "region AS _region",
            "explode(IF(due_month IS NULL, sequence(1, 12), array(due_month))) AS _month",
            f"{_RULE_STRUCT} AS rule",
        )
        self._lists = checkpointed(
            rules_by_month.groupBy("_region", "_month").agg(
                *aliased_columns(rules="collect_list(rule)")
            )
        )
        self._is_small = fits_broadcast(self._lists)

    def match(
        self,
        payments: DataFrame,
        salt_columns: Sequence[str],
        region: str = "region",
        due_month: str = "month(next_premium_dt)",
    ) -> DataFrame:
        """Add ``matching_rules`` and the highest-precedence ``rule`` to payments with ``late_days``.

        ``salt_columns`` are used to salt the joins if the rules are too large to broadcast.
        """
        regional_rules = self._lists.withColumnRenamed("rules", "_regional")
        general_rules = self._lists.filter("_region IS NULL").selectExpr(
            "_month", "rules AS _general"
        )
        keyed_payments = payments.selectExpr(
            "*",
            f"{region} AS _region",
            f"IF(late_days > 0, {due_month}, NULL) AS _month",
        )
        for candidates, join_keys in (
            (regional_rules, ["_region", "_month"]),
            (general_rules, ["_month"]),
        ):
            if self._is_small:
                keyed_payments = keyed_payments.join(
                    broadcast(candidates), join_keys, "left"
                )
            else:
                keyed_payments = salted_join(
                    keyed_payments, candidates, join_keys, salt_columns
                )
        return keyed_payments.selectExpr(
            "* EXCEPT (_region, _month, _regional, _general)",
            f"{_MATCHING_RULES_EXPR} AS matching_rules",
        ).selectExpr("*", "array_min(matching_rules) AS rule")
