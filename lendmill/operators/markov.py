"""Population projection using a Markov chain estimated from observed transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendmill.session import checkpoint


def project_state_counts(
    initial_counts: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Return the expected ``members`` of each ``state`` at each ``step`` from 0 to ``num_steps``.

    ``initial_counts`` lists every state with its member count. ``transitions`` counts the observed
    transitions from ``state`` to ``next_state``; a state with no outgoing transitions is absorbing.

    Uses repeated squaring: each iteration applies the n-step transition matrix to the n steps
    already computed and squares the matrix, so 90 steps take seven joins.
    """
    absorbing_probs = initial_counts.join(transitions, "state", "left_anti").selectExpr(
        "state AS origin", "state", "1D AS weight"
    )
    totals = transitions.groupBy("state").agg(F.sum("moves").alias("total"))
    observed_probs = transitions.join(totals, "state").selectExpr(
        "state AS origin", "next_state AS state", "moves / total AS weight"
    )
    state_counts = initial_counts.selectExpr(
        "0 AS step", "state", "double(members) AS weight"
    )
    # Rows with an origin hold transition probabilities; rows with a step hold state counts.
    chain = checkpoint(
        observed_probs.union(absorbing_probs).unionByName(
            state_counts, allowMissingColumns=True
        )
    )
    for exponent in range(num_steps.bit_length()):
        chain = checkpoint(
            _advance_chain(chain, 2**exponent).unionByName(
                chain.filter("origin IS NULL")
            )
        )

    zero_counts = initial_counts.selectExpr(
        f"explode(sequence(0, {num_steps})) AS step", "state", "0D AS weight"
    )
    projected = (
        chain.filter(col("step") <= num_steps)
        .select(*zero_counts.columns)
        .union(zero_counts)
    )
    return projected.groupBy("step", "state").agg(F.sum("weight").alias("members"))


def _advance_chain(chain: DataFrame, num_steps: int) -> DataFrame:
    """Multiply the state counts and probabilities by the matrix, which spans ``num_steps`` steps."""
    transition_probs = chain.filter("origin IS NOT NULL").selectExpr(
        "origin AS state", "state AS next_state", "weight AS rate"
    )
    advanced = chain.join(transition_probs, "state").selectExpr(
        "origin",
        f"step + {num_steps} AS step",
        "next_state AS state",
        "weight * rate AS weight",
    )
    return advanced.groupBy("origin", "step", "state").agg(
        F.sum("weight").alias("weight")
    )
