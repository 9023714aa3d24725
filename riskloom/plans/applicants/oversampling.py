"""Class balancing with synthetic defaulters (SMOTE; Chawla et al., 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    size,
    zip_with,
)

from riskloom.functions.credit import is_labelled
from riskloom.functions.numbers import draw
from riskloom.operators.distributions import Standardiser
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.sampling import shuffle
from riskloom.operators.skew import broadcast_if_small
from riskloom.plans.applicants.features import FEATURES, LABEL
from riskloom.plans.policy import SEED
from riskloom.session import materialize, get_shuffle_partitions, create_local_df

# Under severe class imbalance, a base row's samples are generated in chunks across several tasks.
COPIES_AT_ONCE = 1000

SYNTHETIC_ROWS = """
    base_id bigint, copy_no int, neighbor_id bigint, fraction double, features array<double>
"""


def oversample_defaults(prepared: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Generate enough synthetic defaulters to balance the classes among labelled, complete rows.

    Each sample is a random interpolation between a real defaulter and one of its ``k`` nearest
    neighbours in the same class. Samples are distributed evenly across the real defaulters.
    """
    training = prepared.filter(is_labelled()).dropna(subset=FEATURES)
    scaler = Standardiser.fit(training, FEATURES)
    minority = materialize(
        training.filter(col(LABEL) == 1).select(
            col("applicant_id").alias("id"),
            LABEL,
            array(*FEATURES).cast("array<double>").alias("features"),
            array(*scaler.scores()).alias("point"),
        )
    )
    num_minority = minority.count()
    num_synthetic = scaler.rows - 2 * num_minority
    if num_minority < 2 or num_synthetic <= 0:
        return create_local_df(prepared.sparkSession, [], SYNTHETIC_ROWS)

    samples_per_row, remainder = divmod(num_synthetic, num_minority)
    key_cols = "id", "copy_no"
    neighbour_index = floor(
        draw("neighbour", seed, *key_cols) * size("neighbours")
    ).cast("int")
    base_rows = (
        shuffle(minority.drop("point"), [LABEL], "id", seed)
        .withColumn("copies", samples_per_row + (col("place") <= remainder).cast("int"))
        .filter(col("copies") > 0)
        .join(
            nearest_neighbours(minority.select("id", "point"), num_minority, k, seed),
            "id",
        )
        .withColumn("first", explode(sequence(lit(1), "copies", lit(COPIES_AT_ONCE))))
    )
    if samples_per_row >= COPIES_AT_ONCE:
        base_rows = base_rows.repartition(
            get_shuffle_partitions(prepared.sparkSession), "id", "first"
        )
    chunk_end = least(col("first") + (COPIES_AT_ONCE - 1), "copies")
    samples = base_rows.withColumn(
        "copy_no", explode(sequence("first", chunk_end))
    ).select(
        col("id").alias("base_id"),
        "copy_no",
        get("neighbours", neighbour_index).alias("neighbor_id"),
        draw("fraction", seed, *key_cols).alias("fraction"),
        col("features").alias("start"),
    )
    neighbours = minority.select(
        col("id").alias("neighbor_id"), col("features").alias("end")
    )
    interpolated = zip_with("start", "end", lambda a, b: a + col("fraction") * (b - a))
    return samples.join(broadcast_if_small(neighbours), "neighbor_id").select(
        "base_id", "copy_no", "neighbor_id", "fraction", interpolated.alias("features")
    )
