"""Estimate each recipient's propensity to read, controlling for document kind.

The model is `is_read = mean + recipient effect + kind effect`, fitted by ridge regression. Given
the kind effects, each recipient effect has a closed form and can be eliminated. This leaves one
linear equation per kind:

    (n_k + penalty) b_k - sum_i n_ik (sum_l n_il b_l) / (n_i + penalty)
        = r_k - sum_i n_ik r_i / (n_i + penalty)

where n counts documents and r sums `is_read - mean`, by recipient i and by kind k or l.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.identifiers import with_id_text
from outreach.models import ConvergenceError
from outreach.operators.engagement import get_recipient_documents
from outreach.operators.frames import union_all
from outreach.session import ScratchTables, materialize
from outreach.settings import Settings

PENALTY = 5.0
MAX_STEPS = 1000
_TOLERANCE = 1e-10


class ReadEffects(NamedTuple):
    """Fitted effects: `recipients` (member_id, documents, read_index), `kinds` (kind, effect)."""

    recipients: DataFrame
    kinds: DataFrame


def fit_read_effects(
    inbox: DataFrame, settings: Settings, max_steps: int = MAX_STEPS
) -> ReadEffects:
    """Fit the model, raising if it doesn't converge in `max_steps`. `read_index` 1 is average."""
    documents = get_recipient_documents(
        inbox.filter(doc.is_digital(settings) & F.col("is_read").isin(0, 1)),
        doc.document_kind().alias("kind"),
        "is_read",
    )
    counts = materialize(
        documents.groupBy("member_id", "kind").agg(
            F.count("*").alias("n"), F.sum("is_read").alias("reads")
        )
    )
    (mean,) = counts.agg(F.sum("reads") / F.sum("n")).first()
    cells = counts.withColumn("r", F.col("reads") - F.col("n") * (mean or 0.0))
    has_rows = mean is not None
    kinds = (
        _solve_conjugate_gradient(cells, max_steps)
        if has_rows
        else cells.selectExpr("kind", "r AS effect")
    )
    recipient_effect = F.sum(F.col("r") - F.col("n") * F.col("effect")) / (
        F.sum("n") + PENALTY
    )
    recipients = (
        cells.join(kinds, "kind")
        .groupBy("member_id")
        .agg(F.sum("n").alias("documents"), (1 + recipient_effect).alias("read_index"))
    )
    return ReadEffects(with_id_text(recipients), kinds)


def _solve_conjugate_gradient(cells: DataFrame, max_steps: int) -> DataFrame:
    """Solve for the kind effects by conjugate gradient, preconditioned by each kind's weight.

    All vectors are columns of one state table. The Chronopoulos-Gear variant computes both inner
    products together, so each iteration is a single query that writes the next state table and
    collects the inner products as observed metrics.
    """
    spark = cells.sparkSession
    weight = F.col("weight")
    residual = F.col("residual")
    matvec = F.col("image")
    initial = _subtract_recipient_effects(cells, F.col("r")).groupBy("kind")
    initial = initial.agg(
        (F.sum("n") + PENALTY).alias("weight"), F.sum("left").alias("residual")
    )
    scratch = ScratchTables(spark)
    zeros = dict.fromkeys(("effect", "direction", "direction_image"), F.lit(0.0))
    state = scratch.store(initial).withColumns(zeros)
    errors = []
    alpha = 1.0
    try:
        for _ in range(max_steps):
            observation, products = Observation(), (
                residual * residual,
                residual * matvec,
            )
            state = _with_matvec_product(state, cells).observe(
                observation,
                *(F.sum(p / weight).alias(f"sum{i}") for i, p in enumerate(products)),
            )
            with scratch:
                scratch = ScratchTables(spark)
                state = scratch.store(state)
            error, curvature = observation.get["sum0"], observation.get["sum1"]
            beta = error / errors[-1] if errors else 0.0
            errors.append(error)
            if error <= _TOLERANCE**2 * max(errors[0], 1.0):
                return materialize(state.select("kind", "effect"))
            alpha = error / (curvature - beta * error / alpha)
            direction = residual / weight + beta * F.col("direction")
            direction_matvec = matvec + beta * F.col("direction_image")
            state = state.select(
                "kind",
                weight,
                (residual - alpha * direction_matvec).alias("residual"),
                (F.col("effect") + alpha * direction).alias("effect"),
                direction.alias("direction"),
                direction_matvec.alias("direction_image"),
            )
    finally:
        scratch.close()
    raise ConvergenceError(
        f"the kinds' effects did not settle within {max_steps} steps"
    )


def _subtract_recipient_effects(cells: DataFrame, amount: Column) -> DataFrame:
    """Subtract the recipient effect from each cell's `amount`, returning the residual as `left`."""
    member_window = Window.partitionBy("member_id")
    amounts = cells.select("member_id", "kind", "n", amount.alias("amount"))
    effect = F.sum("amount").over(member_window) / (
        F.sum("n").over(member_window) + PENALTY
    )
    return amounts.select(
        "kind", "n", (F.col("amount") - F.col("n") * effect).alias("left")
    )


def _with_matvec_product(state: DataFrame, cells: DataFrame) -> DataFrame:
    """Add `image`, the system matrix times the preconditioned residual `residual / weight`."""
    preconditioned = F.col("residual") / F.col("weight")
    adjusted = _subtract_recipient_effects(
        cells.join(state, "kind"), F.col("n") * preconditioned
    ).drop("n")
    sums = (F.sum(name).alias(name) for name in [*state.columns[1:], "left"])
    merged = union_all([state, adjusted]).groupBy("kind").agg(*sums)
    return merged.withColumn("image", F.col("left") + PENALTY * preconditioned).drop(
        "left"
    )
