"""Point forecasts for counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def median_count(mean: Column) -> Column:
    """Approximate the Poisson median, the point forecast that minimizes mean absolute error."""
    return F.floor(mean + 1 / 3).cast("double")
