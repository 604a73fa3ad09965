"""Bootstrap distribution of the fraud-class F1 score, computed in a single scan.

F1 depends only on each row's label and prediction. Rows with the same label and the same prediction from every
model form one contingency table cell, so resampling n rows with replacement is equivalent to one multinomial
draw over the cells. Spark computes the cell counts, after which the sampling cost is independent of the row count.

Many models can produce many cells, so the cells stay on the executors, hashed into a fixed number of blocks.
Sampling has two stages: each resample is allocated across blocks, then across the cells within each block.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod, xxhash64

from txrisk.functions.draws import DEFAULT_SEED
from txrisk.functions.statistics import divide_or_zero
from txrisk.functions.vectors import get_vector_elements
from txrisk.models import LogisticModel
from txrisk.schemas import VECTOR_COL
from txrisk.session import checkpoint

DEFAULT_REPLICATES = 3_000

_NUM_BLOCKS = 256


def bootstrap_f1(
    examples: DataFrame,
    models: Mapping[str, LogisticModel],
    replicates: int = DEFAULT_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> tuple[dict[str, float], DataFrame]:
    """Compute every model's F1 on the same full-size resamples of labelled, complete feature vectors.

    Returns each model's observed F1 on the original examples, and a DataFrame with one row per ``replicate``
    and an F1 column named after each model.
    """
    features = get_vector_elements(VECTOR_COL)
    model_indices = range(len(models))
    predictions = array(
        *((model.margin(features) > 0).cast("int") for model in models.values())
    )
    cells = examples.groupBy("tx_fraud", predictions.alias("alerts")).count()
    cells = checkpoint(
        cells.withColumn(
            "block", pmod(xxhash64("tx_fraud", "alerts"), lit(_NUM_BLOCKS))
        )
    )

    # F1 = 2 * TP / (predicted positives + actual positives). The sampler returns TP as "hits" and the denominator as "marks".
    tp = array(*(F.expr(f"sum(count * alerts[{i}] * tx_fraud)") for i in model_indices))
    denominators = array(
        *(F.expr(f"sum(count * (alerts[{i}] + tx_fraud))") for i in model_indices)
    )
    block_totals = sorted(
        cells.groupBy("block").agg(F.sum("count"), tp, denominators).collect()
    )
    if not block_totals:
        replicate_ids = examples.sparkSession.range(replicates).selectExpr(
            "int(id) AS replicate"
        )
        return dict.fromkeys(models, 0.0), replicate_ids.withColumns(
            dict.fromkeys(models, lit(0.0))
        )
    block_ids, block_sizes, tp, denominators = map(
        np.array, zip(*block_totals, strict=True)
    )
    observed_f1 = 2 * tp.sum(axis=0) / np.maximum(denominators.sum(axis=0), 1)

    sample_sizes = np.random.default_rng(seed).multinomial(
        block_sizes.sum(), block_sizes / block_sizes.sum(), size=replicates
    )
    sampler = _make_block_sampler(
        dict(zip(block_ids.tolist(), sample_sizes.T, strict=True)), seed
    )
    block_samples = cells.groupBy("block").applyInArrow(
        sampler, "replicate int, hits array<bigint>, marks array<bigint>"
    )
    f1_exprs = (
        divide_or_zero(F.expr(f"2 * sum(hits[{i}])"), F.expr(f"sum(marks[{i}])"))
        for i in model_indices
    )
    resampled = block_samples.groupBy("replicate").agg(
        *(expr.alias(name) for expr, name in zip(f1_exprs, models, strict=True))
    )
    return dict(zip(models, observed_f1.tolist(), strict=True)), resampled


def _make_block_sampler(
    sample_sizes: Mapping[int, np.ndarray], seed: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that resamples one block and returns each model's true positives and F1 denominator per replicate."""

    def sample_block(cells: pa.Table) -> pa.Table:
        block_id = cells["block"][0].as_py()
        predictions = (
            cells["alerts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(cells), -1)
        )
        labels = cells["tx_fraud"].to_numpy()
        order = np.lexsort((*predictions.T, labels))
        predictions = predictions[order]
        is_fraud = labels[order, None]
        counts = cells["count"].to_numpy()[order]
        f1_terms = np.stack((predictions * is_fraud, predictions + is_fraud))
        probabilities = counts / counts.sum()
        rng = np.random.default_rng([seed, 1 + block_id])
        tp, denominators = zip(
            *(
                rng.multinomial(n, probabilities) @ f1_terms
                for n in sample_sizes[block_id]
            ),
            strict=True,
        )
        return pa.table(
            {
                "replicate": np.arange(len(tp), dtype=np.int32),
                "hits": tp,
                "marks": denominators,
            }
        )

    return sample_block
