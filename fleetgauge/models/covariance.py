"""Model per-device sensor covariance to detect multivariate outliers that per-sensor checks miss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetgauge.models.features import (
    DELTAS,
    compute_deviations,
    compute_deviations_with_flags,
)
from fleetgauge.models.gaussian import fit_gaussians, is_invertible, squared_distance
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.schema import DEVICE_HOUR_KEYS

MIN_TRAINING_ROWS = 30

# Chi-squared quantile for 3 degrees of freedom: 0.1% of normal points exceed this threshold.
MAX_DISTANCE_SQ = 16.27


def fit_device_models(readings: DataFrame) -> DataFrame:
    """Fit one Gaussian model per device to the deviations of its unflagged readings.

    Devices with too few readings or a singular covariance matrix are excluded.
    """
    unflagged = compute_deviations_with_flags(readings).filter("NOT flagged")
    models = fit_gaussians(unflagged, DELTAS, ["device_id"])
    return models.filter((col("training_rows") >= MIN_TRAINING_ROWS) & is_invertible())


def find_outlier_readings(
    readings: DataFrame, models: DataFrame, max_distance_sq: float = MAX_DISTANCE_SQ
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance exceeds `max_distance_sq`.

    Each reading is scored against its device's stored model in `models`.
    """
    return (
        compute_deviations(readings)
        .join(broadcast_if_small(models), "device_id")
        .withColumn("distance_sq", squared_distance(DELTAS))
        .filter(col("distance_sq") > max_distance_sq)
        .select(*DEVICE_HOUR_KEYS, "timestamp", *DELTAS, "distance_sq", "training_rows")
    )
