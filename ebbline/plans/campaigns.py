"""Assign a retention action to each customer using the playbook rules, and compute campaign costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, nanvl, struct

from ebbline.config import CHURN_DAYS
from ebbline.functions.numeric import money_sum
from ebbline.operators.activity import customer_activity
from ebbline.operators.bands import BANDS
from ebbline.operators.rfm import SEGMENTS, rfm_base, rfm_scores
from ebbline.plans.scoring import ModelRelease, compute_scoring_anchors, score_activity
from ebbline.sinks.reports import write_report
from ebbline.sinks.tables import ParquetTables
from ebbline.storage import materialize

ACTIONS_TABLE = "proposed_actions"
COST_REPORT = "campaign_costs"

_RULE_JOIN_KEYS = ["segment", "risk_band"]


def plan_campaigns(
    release: ModelRelease,
    transactions: DataFrame,
    playbook: DataFrame,
    output_dir: str,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Score and segment all current customers, overwrite the proposed actions table, and write the cost report."""
    anchors = compute_scoring_anchors(transactions, churn_days)
    activity = materialize(customer_activity(transactions, anchors))
    scored = score_activity(
        release,
        rfm_scores(rfm_base(activity, keep=activity.columns)),
        anchors.cutoff.date(),
    )
    columns = (
        "customer_id",
        "segment",
        "monetary",
        "risk_score",
        "risk_band",
        "rule_id",
        "action",
        "cost",
    )
    proposals = propose_actions(scored, playbook).select(*columns, "reference_date")
    saved_proposals = ParquetTables(output_dir).replace(ACTIONS_TABLE, proposals)
    write_report(campaign_costs(saved_proposals), output_dir, COST_REPORT)
    return saved_proposals


def propose_actions(customers: DataFrame, playbook: DataFrame) -> DataFrame:
    """Add ``rule_id``, ``action`` and ``cost`` from the latest rule matching the customer's segment and risk band.

    All three are null if no rule matches exactly. A NaN cost is converted to null.
    """
    valid_rules = playbook.filter(
        col("segment").isin(*SEGMENTS) & col("risk_band").isin(*BANDS)
    )
    rule = struct("rule_id", "action", nanvl("cost", lit(None)).alias("cost"))
    # Safe to broadcast: deduplication leaves at most one rule per join key (four segments by four bands).
    latest_rules = (
        valid_rules.groupBy(*_RULE_JOIN_KEYS)
        .agg(F.max(rule).alias("rule"))
        .select(*_RULE_JOIN_KEYS, "rule.*")
    )
    return customers.join(broadcast(latest_rules), _RULE_JOIN_KEYS, "left")


def campaign_costs(proposals: DataFrame) -> DataFrame:
    """Aggregate customer count and known cost per action. Customers with no matching rule have a null action."""
    has_rule = col("rule_id").isNotNull()
    return (
        proposals.groupBy("action")
        .agg(
            count("*").alias("customers"),
            money_sum(col("cost")).alias("cost"),
            count_if(~has_rule).alias("without_rule"),
            count_if(has_rule & col("cost").isNull()).alias("without_cost"),
        )
        .orderBy("action")
    )
