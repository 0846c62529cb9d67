"""Project recipient engagement with a Markov chain over calendar quarters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import timestamp_ntz_literal
from outreach.functions.identifiers import with_numeric_id
from outreach.settings import Settings

STATES = ("reading", "ignoring", "idle")
_READING, _IGNORING, _IDLE = _NUMBERS = range(len(STATES))


def project_engagement(
    inbox: DataFrame, settings: Settings, as_of: date, quarters: int = 8
) -> DataFrame:
    """Project recipient counts per state, starting from the last full quarter before `as_of`.

    In a quarter a recipient is "reading" if they read any of its documents, "ignoring" if they read
    none, and "idle" if they received none. A state with no observed transitions from it, including
    self-transitions, is treated as absorbing.
    """

    def transition_prob(source: int, target: int) -> Column:
        counts = [F.col(f"moves_{source}_{state}") for state in _NUMBERS]
        return F.coalesce(
            F.try_divide(counts[target], sum(counts)), F.lit(float(source == target))
        )

    def advance(sizes: Column, _: Column) -> Column:
        return F.array(
            *(sum(sizes[s] * transition_prob(s, t) for s in _NUMBERS) for t in _NUMBERS)
        )

    sizes = F.aggregate(
        F.array_repeat(F.lit(0), F.col("quarters_ahead")), "sizes", advance
    )
    return (
        _count_transitions(inbox, settings, as_of)
        .withColumn("quarters_ahead", F.explode(F.sequence(F.lit(0), F.lit(quarters))))
        .select(
            "quarters_ahead",
            F.explode(F.map_from_arrays(F.lit(list(STATES)), sizes)).alias(
                "state", "recipients"
            ),
        )
    )


def _count_transitions(inbox: DataFrame, settings: Settings, as_of: date) -> DataFrame:
    """Return one row of transition counts per state pair and the last quarter's state `sizes`.

    Only quarters with documents get a row, so each recipient's window is bounded by the number of
    quarters. Idle quarters are inferred from the gap to the next active quarter.
    """
    end = date(as_of.year, (as_of.month - 1) // 3 * 3 + 1, 1)
    documents = inbox.filter(
        doc.is_digital(settings) & (F.col("received_at") < timestamp_ntz_literal(end))
    )
    member_window = Window.partitionBy("member_id").orderBy("quarter")
    next_quarter = F.coalesce(
        F.lead("quarter").over(member_window), _quarter_index(F.lit(end))
    )
    active_quarters = (
        with_numeric_id(documents, "beneficiary_id")
        .groupBy("member_id", _quarter_index(F.col("received_at")).alias("quarter"))
        .agg(
            F.when(F.bool_or(doc.is_read()), _READING)
            .otherwise(_IGNORING)
            .alias("state")
        )
        .select(
            "state",
            F.lead("state").over(member_window).alias("next_state"),
            (next_quarter - F.col("quarter") - 1).alias("gap"),
        )
    )
    state = F.col("state")
    next_state = F.col("next_state")
    gap = F.col("gap")
    successor = F.when(gap > 0, _IDLE).otherwise(next_state)
    last_state = F.when(next_state.isNull(), F.coalesce(successor, state))

    def transition_count(source: int, target: int) -> Column:
        if source != _IDLE:
            return F.count_if((state == source) & (successor == target))
        if target != _IDLE:
            return F.count_if((gap > 0) & (next_state == target))
        return F.zeroifnull(F.sum(F.when(gap > 0, gap - 1)))

    return active_quarters.agg(
        *(
            transition_count(s, t).alias(f"moves_{s}_{t}")
            for s in _NUMBERS
            for t in _NUMBERS
        ),
        F.array(*(F.count_if(last_state == s).cast("double") for s in _NUMBERS)).alias(
            "sizes"
        ),
    )


def _quarter_index(date_col: Column) -> Column:
    return F.year(date_col) * 4 + F.quarter(date_col)
