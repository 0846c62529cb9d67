"""Groups of recipients who read alike."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.identifiers import with_id_text
from outreach.models import ConvergenceError
from outreach.operators.engagement import get_recipient_documents
from outreach.session import ScratchTables, materialize
from outreach.settings import Settings

FEATURES = ("read_share", "volume", "staleness")
MAX_STEPS = 1000

# The number of documents, and of days without a read, at which a feature reaches one half.
_VOLUME_HALF_SATURATION = 5
_STALENESS_HALF_SATURATION = 180
_POINTS_PER_TASK = 250_000
_MIN_TASKS = 4


def reading_features(inbox: DataFrame, settings: Settings, day: date) -> DataFrame:
    """Per recipient: how reliably, how much and how long ago they read, each from 0 to 1."""
    documents = get_recipient_documents(
        inbox.filter(doc.is_digital(settings)),
        doc.is_read().alias("was_read"),
        F.when(doc.is_read_before(day), F.to_date("read_at")).alias("read_day"),
    )
    count = F.count("*")
    idle_days = F.datediff(F.lit(day), F.max("read_day"))
    features = documents.groupBy("member_id").agg(
        (F.count_if("was_read") / count).alias("read_share"),
        (count / (count + _VOLUME_HALF_SATURATION)).alias("volume"),
        F.coalesce(
            idle_days / (idle_days + _STALENESS_HALF_SATURATION), F.lit(1.0)
        ).alias("staleness"),
    )
    return with_id_text(features)


def assign_segments(
    features: DataFrame, segments: int = 4, seed: int = 1, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Add each recipient's k-means `segment`, numbered from the least reliable readers up.

    Raises if the centres still move after `max_steps`.
    """
    features = materialize(features)
    with ScratchTables(features.sparkSession) as scratch:
        points = scratch.store(features.groupBy(*FEATURES).count())
        centres = sorted(_fit_centres(points, segments, seed, max_steps))
    distances = F.array(*map(_squared_distance, centres)).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return features.withColumn("segment", nearest.cast("int"))


def segment_summary(segmented: DataFrame) -> DataFrame:
    """The size and mean features of each segment."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("segment").agg(F.count("*").alias("recipients"), *means)


def _fit_centres(
    points: DataFrame, segments: int, seed: int, max_steps: int
) -> list[list[float]]:
    """The k-means centres of distinct points, each weighted by its `count` of recipients.

    The points are laid out by their values alone, so that the seeded start, and with it the
    result, is the same on any cluster.
    """
    size = points.count()
    if size <= segments:
        return [list(point) for point in points.select(*FEATURES).collect()]
    laid_out = (
        points.repartition(max(_MIN_TASKS, size // _POINTS_PER_TASK), *FEATURES)
        .sortWithinPartitions(*FEATURES)
        .select(array_to_vector(F.array(*FEATURES)).alias("features"), "count")
    )
    learner = KMeans(
        k=segments, weightCol="count", seed=seed, tol=1e-5, maxIter=max_steps
    )
    model = learner.fit(laid_out)
    if model.summary.numIter >= max_steps:
        raise ConvergenceError(f"the segments did not settle within {max_steps} steps")
    return [centre.tolist() for centre in model.clusterCenters()]


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (F.col(name) - value) ** 2 for name, value in zip(FEATURES, centre, strict=True)
    )
