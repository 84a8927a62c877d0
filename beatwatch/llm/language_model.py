"""Perplexity scoring with a hierarchical Pitman-Yor bigram model trained by Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. Each of its tables is a customer of a shared parent restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. There is no pruning: the model
contains every bigram and word in the training texts.

Each sweep has two phases. First, the cells of the bigram grid resample their table counts given
the parent's word probabilities. The vocabulary slices then aggregate those table counts and
resample the parent's tables and probabilities. Only table counts and weights are shuffled between
phases; occurrence counts stay in their partitions. A token's probability is the mean prediction
over the sweeps after burn-in.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from beatwatch.llm import bigram_grid, blocks, frames
from beatwatch.llm.bigram_grid import ROLES, Grid, iter_run_slices, sum_by_index
from beatwatch.llm.blocks import (
    Block,
    BlocksByTopic,
    filter_by_topic,
    concat_block_arrays,
    pack_arrays,
    apply_per_group,
    checkpoint_with_totals,
)
from beatwatch.llm.pitman_yor import Restaurants

# Additive smoothing constant for the unigram baseline.
_BASE_SMOOTHING = 0.1

# Quantization step for token log10 probabilities, far smaller than the sampling noise.
_SCORE_UNIT = 2.0**-16

_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class GibbsSettings:
    """Gibbs sampler settings. The discount parameters are estimated from the counts.

    Attributes:
        burn_in: Number of initial sweeps to discard.
        samples: Number of sweeps after burn-in whose predictions are averaged.
        strength: Concentration parameter: the parent distribution's weight, as a pseudo-count.
        cell_bytes: Average bytes of input text per grid cell.
        max_fan_out: Cell count above which bigrams are shuffled through intermediate relay stages.
            Does not affect the result.
    """

    burn_in: int = 3
    samples: int = 3
    strength: float = 10.0
    cell_bytes: int = 2**23
    max_fan_out: int = 512
    seed: int = 0

    def __post_init__(self):
        must_be_positive = (
            self.samples,
            self.strength,
            self.cell_bytes,
            self.max_fan_out - 1,
        )
        if min(self.burn_in, self.seed) < 0 or min(must_be_positive) <= 0:
            raise ValueError(f"A setting is too small in {self}")


@dataclass(frozen=True)
class _ModelParams:
    """Global model parameters shared by every step."""

    contexts: Restaurants
    parent: Restaurants
    tokens: int
    vocabulary: int
    seed: int

    def rng(self, sweep: int, phase: int, group: int = 0) -> np.random.Generator:
        """Return a seeded generator, so a recomputed step draws the same values."""
        return np.random.default_rng([self.seed, sweep, phase, group])


def score_documents(
    docs: DataFrame, held_out: Column, settings: GibbsSettings = GibbsSettings()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Each text is tokenized in full into words, with A-Z lowercased, plus an end token; null or empty
    text has only the end token. ``score`` is the tokens' log10 probability, ``base_score`` is the
    same under an add-0.1 unigram model, and ``n_known`` counts the tokens seen in training. IDs are
    only passed through, so null IDs and duplicate rows are trained on and scored like any other
    row. With no training data, all tokens are unknown and score 0. Empty input gives empty output.

    To score one corpus against another, pass their union and hold the first one out.
    """
    rows = docs.select(
        frames.doc_id(), held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    rows = rows.withColumn("text", frames.text_or_empty())
    text_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    grid = Grid.holding(text_bytes, settings.cell_bytes)
    first_region, *relay_regions = grid.regions(settings.max_fan_out)
    with ExitStack() as cleanup:

        def partition_and_cache(df: DataFrame) -> DataFrame:
            partitioned = blocks.repartition_by_group(df)
            cleanup.callback(partitioned.unpersist)
            return partitioned

        # Sort so that a recomputed partition splits into the same chunks.
        chunks = partition_and_cache(
            rows.sortWithinPartitions(*rows.columns).mapInArrow(
                functools.partial(bigram_grid.split_into_pairs, grid, first_region),
                from_arrow_schema(blocks.BLOCK_SCHEMA),
            )
        )
        bigrams, relays = filter_by_topic(chunks, "pairs"), []
        for region in relay_regions:
            relays.append(
                (functools.partial(bigram_grid.relay_answers, grid, region), bigrams)
            )
            relay = functools.partial(bigram_grid.relay_pairs, grid, region)
            bigrams = partition_and_cache(apply_per_group(relay, bigrams))

        model, responses = _train_and_predict(
            bigrams, grid, settings, partition_and_cache
        )
        for relay, requests in reversed(relays):
            responses = apply_per_group(relay, requests, responses)
        score_inputs = responses.union(filter_by_topic(chunks, "roster"))
        scores = apply_per_group(
            functools.partial(_score_chunk, model), score_inputs, schema=_SCORE_SCHEMA
        )
        perplexity = expr("pow(10, -score / n_tokens)")
        return frames.store(scores, "scores").withColumn("perplexity", perplexity)


def _train_and_predict(
    bigrams: DataFrame,
    grid: Grid,
    settings: GibbsSettings,
    partition_and_cache: Callable[[DataFrame], DataFrame],
) -> tuple[_ModelParams, DataFrame]:
    """Train on bigrams already routed to their grid cells and predict each one's probability."""
    cells = checkpoint_with_totals(
        apply_per_group(functools.partial(_count_bigrams, grid), bigrams),
        "once",
        "twice",
    )
    slices = checkpoint_with_totals(
        apply_per_group(_count_words, filter_by_topic(cells.frame, *ROLES)),
        "once",
        "twice",
        "tokens",
        "words",
    )
    contexts, parent = (
        Restaurants.fitting(
            level.stats["once"], level.stats["twice"], settings.strength
        )
        for level in (cells, slices)
    )
    n_tokens = int(slices.stats["tokens"])
    vocab_size = int(slices.stats["words"])
    model = _ModelParams(contexts, parent, n_tokens, vocab_size, settings.seed)

    vocabulary = partition_and_cache(slices.frame)
    samples, parents = _run_gibbs_sampler(
        partition_and_cache(filter_by_topic(cells.frame, "cell")),
        vocabulary,
        model,
        settings,
    )
    word_stats = apply_per_group(
        _send_word_counts, vocabulary, filter_by_topic(samples, "word sample")
    )
    stats = word_stats.union(filter_by_topic(samples, "pair sample"))
    return model, apply_per_group(
        functools.partial(_predict_bigrams, model, parents), bigrams, stats
    )


def _run_gibbs_sampler(
    cells: DataFrame,
    vocabulary: DataFrame,
    model: _ModelParams,
    settings: GibbsSettings,
) -> tuple[DataFrame, list[tuple[float, float]]]:
    """Run the Gibbs sweeps, starting from one table per distinct word in each restaurant.

    Return the samples after burn-in and the parent's (customers, tables) totals for each.
    """
    samples, parents = [], []
    tables, parent_tables = None, model.vocabulary
    for sweep in range(settings.burn_in + settings.samples + 1):
        keep_sample = sweep > settings.burn_in
        rng = model.rng(sweep, 0)
        new_table_weight = model.parent.draw_openness(parent_tables, rng) / (
            model.vocabulary + 1
        )
        step = functools.partial(
            _resample_parent_tables, model, sweep, keep_sample, new_table_weight
        )
        parent = checkpoint_with_totals(
            apply_per_group(step, vocabulary, tables), "customers", "tables", "mass"
        )
        parent_tables = parent.stats["tables"]
        if keep_sample:
            samples.append(parent.frame)
            parents.append((parent.stats["customers"], parent_tables))
        if len(parents) == settings.samples:
            break

        base_mass = rng.standard_gamma(model.parent.new_mass(parent_tables))
        base_mass_per_word = base_mass / (model.vocabulary + 1)
        total_mass = base_mass + parent.stats["mass"]
        step = functools.partial(
            _resample_bigram_tables, model, sweep + 1, base_mass_per_word, total_mass
        )
        resampled = apply_per_group(step, cells, filter_by_topic(parent.frame, *ROLES))
        if sweep >= settings.burn_in:
            resampled = checkpoint_with_totals(resampled).frame
            samples.append(resampled)
        tables = filter_by_topic(resampled, *ROLES)
    return functools.reduce(DataFrame.union, samples), parents


def _count_bigrams(grid: Grid, number: int, topics: BlocksByTopic) -> Iterator[Block]:
    """Count a cell's bigrams and send its per-word statistics to the vocabulary slices.

    The cell state keeps only repeated bigrams, since only their table counts need sampling. Their
    words are flagged as ``open``.
    """
    cell = bigram_grid.merge_bigram_counts(topics["pairs"])
    is_repeated = cell.counts > 1
    state = {"counts": cell.counts[is_repeated]}
    for role, (hashes, _, word_indices) in cell.sides.items():
        slices = grid.slices(hashes)
        stats = {
            "hashes": hashes,
            "pairs": sum_by_index(word_indices, cell.counts > 0, len(hashes)),
            "open": sum_by_index(word_indices, is_repeated, len(hashes)) > 0,
        }
        if role == "word":
            stats["counts"] = sum_by_index(word_indices, cell.counts, len(hashes))
        for target, span in iter_run_slices(slices):
            yield Block(
                target,
                role,
                number,
                pack_arrays(**{k: v[span] for k, v in stats.items()}),
            )
        state[role] = (np.cumsum(stats["open"]) - 1)[word_indices[is_repeated]]
        state[f"{role} slices"] = slices[stats["open"]]
    yield Block(
        number,
        "cell",
        number,
        pack_arrays(**state),
        _count_singletons_and_doubletons(cell.counts),
    )


def _count_words(number: int, topics: BlocksByTopic) -> Iterator[Block]:
    """Aggregate a slice's word counts and record which words each cell uses and flags ``open``."""
    hashes = np.sort(concat_block_arrays(topics["context"] + topics["word"], "hashes"))
    hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
    state = {name: np.zeros(len(hashes), np.int64) for name in ("counts", *ROLES)}
    for role in ROLES:
        for block in topics[role]:
            indices = np.searchsorted(hashes, block.array("hashes"))
            state[role][indices] += block.array("pairs")
            if role == "word":
                state["counts"][indices] += block.array("counts")
            routes = {"all": indices, "open": indices[block.array("open")]}
            deltas = pack_arrays(
                **{name: np.diff(route, prepend=0) for name, route in routes.items()}
            )
            yield Block(number, f"{role} route", block.origin, deltas)
    totals = {
        "tokens": float(state["counts"].sum()),
        "words": float(np.sum(state["counts"] > 0)),
    }
    yield Block(
        number,
        "slice",
        number,
        pack_arrays(**state),
        totals | _count_singletons_and_doubletons(state["word"]),
    )


def _count_singletons_and_doubletons(counts: np.ndarray) -> dict[str, float]:
    return {"once": float(np.sum(counts == 1)), "twice": float(np.sum(counts == 2))}


def _get_cell_indices(
    topics: BlocksByTopic, role: str, subset: str
) -> dict[int, np.ndarray]:
    """Map each cell to the indices of its words in this vocabulary slice, for the given role."""
    return {
        block.origin: np.cumsum(block.array(subset))
        for block in topics[f"{role} route"]
    }


def _resample_parent_tables(
    model: _ModelParams,
    sweep: int,
    keep: bool,
    appeal: float,
    number: int,
    topics: BlocksByTopic,
) -> Iterator[Block]:
    """Resample a slice's parent table counts and send new weights to the cells.

    A word's tables are the parent's customers; a context's tables determine its new-table weight.
    """
    rng = model.rng(sweep, 1, number)
    routes = {role: _get_cell_indices(topics, role, "open") for role in ROLES}
    tables = {role: topics["slice"][0].array(role) for role in ROLES}
    for role in ROLES:
        for block in topics[role]:
            tables[role][routes[role][block.origin]] += block.array("further")
    parent_tables = model.parent.reseat(tables["word"], appeal, rng)
    weights = {
        "context": model.contexts.draw_openness(tables["context"], rng),
        "word": rng.standard_gamma(
            model.parent.own_mass(tables["word"], parent_tables)
        ),
    }
    for role in ROLES:
        for cell, indices in routes[role].items():
            yield Block(cell, role, number, pack_arrays(weights=weights[role][indices]))
    stats = {
        "customers": tables["word"],
        "tables": parent_tables,
        "mass": weights["word"],
    }
    sample = pack_arrays(**tables, parent=parent_tables) if keep else pack_arrays()
    yield Block(
        number,
        "word sample",
        sweep,
        sample,
        {k: float(v.sum()) for k, v in stats.items()},
    )


def _resample_bigram_tables(
    model: _ModelParams,
    sweep: int,
    spread: float,
    whole: float,
    number: int,
    topics: BlocksByTopic,
) -> Iterator[Block]:
    """Resample the tables of a cell's repeated bigrams and report those beyond one per bigram.

    ``spread`` is the base distribution's mass per word and ``whole`` is the parent's total mass.
    """
    state = topics["cell"][0]
    word_indices = {role: state.array(role) for role in ROLES}
    context_weights, word_mass = (
        concat_block_arrays(topics[role], "weights")[word_indices[role]]
        for role in ROLES
    )
    new_table_weights = context_weights * (word_mass + spread) / whole
    tables = model.contexts.reseat(
        state.array("counts"), new_table_weights, model.rng(sweep, 2, number)
    )
    for role in ROLES:
        slices = state.array(f"{role} slices")
        extra_tables = sum_by_index(word_indices[role], tables - 1, len(slices))
        for target, span in iter_run_slices(slices):
            yield Block(target, role, number, pack_arrays(further=extra_tables[span]))
    yield Block(number, "pair sample", sweep, pack_arrays(tables=tables))


def _send_word_counts(number: int, topics: BlocksByTopic) -> Iterator[Block]:
    """Send each cell the occurrence counts and per-sample table counts of all its words."""
    counts = topics["slice"][0].array("counts")
    for role, names in (("context", ["context"]), ("word", ["word", "parent"])):
        samples = topics["word sample"]
        tables = {
            name: np.array([sample.array(name) for sample in samples]) for name in names
        }
        for cell, indices in _get_cell_indices(topics, role, "all").items():
            cell_tables = {name: values[:, indices] for name, values in tables.items()}
            yield Block(
                cell, role, number, pack_arrays(counts=counts[indices], **cell_tables)
            )


def _predict_bigrams(
    model: _ModelParams,
    parents: Sequence[tuple[float, float]],
    number: int,
    topics: BlocksByTopic,
) -> Iterator[Block]:
    """Return each bigram's mean probability, as a quantized -log10 cost, and its word's count."""
    cell = bigram_grid.merge_bigram_counts(topics["pairs"])
    context_indices, word_indices = (cell.sides[role].of_pair for role in ROLES)
    context_counts = concat_block_arrays(topics["context"], "counts")[context_indices]
    context_tables = concat_block_arrays(topics["context"], "context")
    word_tables, parent_tables = (
        concat_block_arrays(topics["word"], name) for name in ("word", "parent")
    )

    tables = np.minimum(cell.counts, 1)
    prob_sums = 0.0
    for i, sample in enumerate(topics["pair sample"]):
        tables[cell.counts > 1] = sample.array("tables")
        parent_probs = model.parent.predict(
            word_tables[i], parent_tables[i], *parents[i], 1 / (model.vocabulary + 1)
        )
        prob_sums += model.contexts.predict(
            cell.counts,
            tables,
            context_counts,
            context_tables[i][context_indices],
            parent_probs[word_indices],
        )
    cost = np.rint(-np.log10(prob_sums / len(parents)) / _SCORE_UNIT).astype(np.int64)
    results = {
        "cost": cost,
        "seen": concat_block_arrays(topics["word"], "counts")[word_indices],
    }
    return bigram_grid.build_responses(number, topics["pairs"], cell, results)


def _score_chunk(
    model: _ModelParams, number: int, topics: BlocksByTopic
) -> Iterator[tuple]:
    metadata = topics["roster"][0]
    doc_indices = metadata.array("owners")
    occurrences = metadata.array("occurrences")

    def sum_by_document(bigram_values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, np.repeat(bigram_values, occurrences))

    word_counts = concat_block_arrays(topics["answer"], "seen")
    unigram_probs = (word_counts + _BASE_SMOOTHING) / (
        model.tokens + _BASE_SMOOTHING * (model.vocabulary + 1)
    )
    doc_ids = np.ma.array(
        metadata.array("doc_id").view(np.int64), mask=metadata.array("unnamed")
    )
    columns = (
        doc_ids,
        metadata.array("held_out"),
        np.bincount(doc_indices),
        sum_by_document(word_counts > 0).astype(np.int64),
        np.full(len(doc_ids), model.tokens),
        sum_by_document(np.log10(unigram_probs)),
        0.0
        - sum_by_document(concat_block_arrays(topics["answer"], "cost")) * _SCORE_UNIT,
    )
    return zip(*(column.tolist() for column in columns))
