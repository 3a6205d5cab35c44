"""Classify roads as major or minor using logistic regression on traffic flows alone."""

import logging

from pyspark.sql import DataFrame

from kerbline.functions.sql import strings
from kerbline.operators.materialize import materialize
from kerbline.plans.learning.fitting import fit_probability
from kerbline.plans.warehouse.staging import COUNT_KEY
from kerbline.schemas import VEHICLE_COLUMNS

log = logging.getLogger(__name__)

LABELS = ("Major", "Minor")

# Log-transformed flows, plus missing-value indicators so the model can learn a substitute value.
FEATURES = (
    *(f"log1p(greatest({column}, 0))" for column in VEHICLE_COLUMNS),
    *(f"coalesce({column} < 0, true)" for column in VEHICLE_COLUMNS),
)


def classify_road_types(counts: DataFrame, held_out_year: int) -> DataFrame:
    """Predict road types for unlabelled counts and for the held-out year, which is used to measure recall.

    The model is trained on the years before `held_out_year`.
    """
    counts = materialize(
        counts.dropna(subset=COUNT_KEY).select(
            *COUNT_KEY, "road_type", *VEHICLE_COLUMNS
        )
    ).rows
    training = counts.filter(
        f"year < {held_out_year} AND road_type IN {strings(LABELS)}"
    )
    scored = counts.filter(f"year = {held_out_year} OR road_type IS NULL").withColumn(
        "major_probability",
        fit_probability(training, FEATURES, label="road_type = 'Major'"),
    )
    prediction_expr = "IF(major_probability >= 0.5, 'Major', 'Minor') AS predicted_type"
    predictions = materialize(
        scored.selectExpr(
            *COUNT_KEY, "road_type", prediction_expr, "major_probability"
        ),
        **{
            label: f"avg(IF(road_type = '{label}', int(predicted_type = road_type), NULL))"
            for label in LABELS
        },
    )
    log.info("recall on %d, which was held out: %s", held_out_year, predictions.metrics)
    return predictions.rows
