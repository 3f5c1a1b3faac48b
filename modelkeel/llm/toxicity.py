"""k-NN toxicity scoring by TF-IDF cosine similarity, returning the nearest labelled examples as evidence.

Over the full vocabulary, similarity is dominated by language and topic, and a few insults barely affect it. As is
usual for k-NN text classification, the vectors are therefore restricted to terms selected by their association with
the label. Clean examples containing those terms count as negative votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    element_at,
    explode,
    greatest,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
)

from modelkeel.llm.block_max import BlockMaxIndex, SparseRows
from modelkeel.llm.frames import map_texts, sanitize_text
from modelkeel.llm.ragged import Ragged, to_list_array, lengths_to_offsets
from modelkeel.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts
from modelkeel.sources.workspace import materialize

_EVIDENCE_TYPE = "struct<doc_id: bigint, toxic: boolean, similarity: double>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting a ``ToxicityModel``.

    ``max_examples`` caps the sample of labelled documents (half per label) and ``max_postings`` caps the number of
    term weights in it; together they bound the size of the broadcast model. Nothing else is sampled.

    A term is a lower-cased word, or its first ``stem_chars`` characters as a language-agnostic stem. Feature selection
    keeps the top ``max_terms`` terms by G statistic. Each must reach ``min_association`` (15.1 is p = 0.0001) and be
    at least ``min_lift`` times as frequent in toxic examples as in clean ones.

    The ``neighbours`` nearest examples vote, weighted by squared cosine similarity. ``doubt`` is a smoothing term that
    acts as a constant negative vote, so a few distant examples cannot decide the result. Votes are calibrated by
    cross-validation with ``folds`` folds.
    """

    max_examples: int = 20_000
    max_postings: int = 4_000_000
    stem_chars: int = 4
    max_terms: int = 4096
    min_association: float = 15.1
    min_lift: float = 3.0
    neighbours: int = 15
    doubt: float = 1.0
    folds: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    settings: ToxicitySettings
    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit on ``labels`` (``doc_id``, ``toxic`` 0 or 1), with document frequencies from all ``documents``.

        Invalid labels, null labels and labels with no matching document are ignored. Examples are deduplicated by
        text and label, so a text with both labels yields two. With no examples, every score is 0.5.
        """
        examples_df, class_weights = _sample_examples(documents, labels, settings)
        terms, is_selected = _select_terms(examples_df, settings)
        idf = _compute_idf(documents, terms, settings)
        table, counts = _collect_examples(examples_df, terms, settings)
        is_toxic = table["toxic"].to_numpy()
        folds = table["fold"].to_numpy()

        # Use terms selected without the held-out fold. Otherwise leakage would make spurious terms look reliable.
        votes = np.zeros(len(table))
        for fold in range(settings.folds):
            vectors = _tf_idf(counts.where(is_selected[counts.terms.values, fold]), idf)
            train_index = BlockMaxIndex(
                vectors.where(folds[vectors.terms.rows] != fold), len(terms)
            )
            for row in np.flatnonzero(folds == fold):
                indices, similarities = train_index.nearest(
                    *vectors[row], settings.neighbours
                )
                votes[row] = _weighted_vote(is_toxic[indices], similarities, settings)

        index = BlockMaxIndex(
            _tf_idf(counts.where(is_selected[counts.terms.values, -1]), idf), len(terms)
        )
        calibration = fit_sigmoid(votes, is_toxic, class_weights[is_toxic.astype(int)])
        return cls(
            settings,
            terms,
            idf * is_selected[:, -1],
            index,
            table["doc_id"].to_numpy(),
            is_toxic,
            calibration,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score`` (the toxicity probability), its selected ``terms`` and its ``evidence``.

        The evidence lists the nearest examples, closest first, with ties broken by a hash of their text. A score
        depends only on the full text, so duplicate rows and null ids get no special handling. A text with no selected
        terms, including a null text, has no evidence and is scored as a vote of 0. Empty input gives empty output.
        Other columns pass through unless an output column has the same name.
        """
        model = documents.sparkSession.sparkContext.broadcast(self)
        schema = f"score double, terms array<string>, evidence array<{_EVIDENCE_TYPE}>"
        return map_texts(
            documents, lambda texts: model.value._score_texts(texts), schema
        )

    def _score_texts(self, texts: pa.Array) -> list:
        counts = count_terms(texts, self.settings.stem_chars, self.terms)[0]
        vectors = _tf_idf(counts.where(self.idf[counts.terms.values] > 0), self.idf)
        nearest = [
            self.index.nearest(*vectors[row], self.settings.neighbours)
            for row in range(len(texts))
        ]
        votes = np.array(
            [
                _weighted_vote(self.is_toxic[indices], cosines, self.settings)
                for indices, cosines in nearest
            ]
        )
        indices, cosines = map(np.concatenate, zip(*nearest))
        fields = [self.example_ids[indices], self.is_toxic[indices], cosines]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "similarity"])
        return [
            _sigmoid(self.calibration[0] + self.calibration[1] * votes),
            to_list_array(vectors.terms.offsets, self.terms.take(vectors.terms.values)),
            to_list_array(
                lengths_to_offsets([len(neighbours) for neighbours, _ in nearest]),
                evidence,
            ),
        ]


def count_terms(
    texts: pa.Array, stem_chars: int, terms: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return per-text counts of ``terms`` (default: all terms found) and the terms themselves. Stems end in a dash."""
    tokenized = TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC)
    # Split on non-ASCII punctuation at the vocabulary level, so each distinct word is processed only once.
    parts = pc.split_pattern_regex(
        pc.utf8_lower(tokenized.vocabulary).cast(pa.string()), r"[^\pL\pM\pN]+"
    )
    tokens = parts.flatten()
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens, 0, stem_chars), "", "-"
    )
    if terms is None:
        terms = pa.concat_arrays([tokens, stems]).unique()
    term_ids = np.column_stack(
        [
            pc.index_in(values, terms).fill_null(-1).to_numpy()
            for values in (tokens, stems)
        ]
    )
    is_term = (term_ids >= 0) & (
        pc.utf8_length(tokens).to_numpy()[:, None] >= [1, stem_chars]
    )
    by_word = Ragged(
        term_ids.ravel(), 2 * lengths_to_offsets(parts.value_lengths().to_numpy())
    ).where(is_term.ravel())
    by_text = by_word.take(tokenized.codes.values).regroup(tokenized.codes.offsets)
    packed_keys, counts = np.unique(
        by_text.rows << 32 | by_text.values, return_counts=True
    )
    return (
        SparseRows(
            Ragged.from_rows(packed_keys & 0xFFFFFFFF, packed_keys >> 32, len(texts)),
            counts,
        ),
        terms,
    )


def fit_sigmoid(
    votes: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the log-odds intercept and slope by Platt scaling. Smoothed targets keep both finite on separable data."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    design, params = np.column_stack([np.ones(len(votes)), votes]), np.zeros(2)

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    while True:
        scores = _sigmoid(design @ params)
        hessian = design.T * (weights * scores * (1 - scores)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (weights * (scores - targets)))[0]
        next_params = min(
            (params - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(params) - loss(next_params) < 1e-9:
            return params
        params = next_params


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _weighted_vote(
    is_toxic: np.ndarray, similarities: np.ndarray, settings: ToxicitySettings
) -> float:
    weights = similarities**2
    return (
        weights @ is_toxic / (weights.sum() + settings.doubt) if len(weights) else 0.0
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return SparseRows(
        counts.terms, (1 + np.log(counts.weights)) * idf[counts.terms.values]
    ).normalized()


def _sample_examples(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[DataFrame, np.ndarray]:
    """Return a materialized stratified sample and the inverse sampling rates of the clean and toxic classes."""
    texts_df = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    label = col("toxic").try_cast("double")
    valid_df = (
        labels.where(label.isin(0, 1))
        .select("doc_id", (label == 1).alias("toxic"))
        .distinct()
    )
    valid_df = materialize(
        valid_df.join(texts_df.select("doc_id").distinct(), "doc_id", "semi"), "labels"
    )
    class_counts = dict(valid_df.groupBy("toxic").count().collect())
    max_per_class = settings.max_examples // 2
    clean_df, toxic_df = (
        valid_df.where(col("toxic") == is_toxic).orderBy(xxhash64("doc_id"))
        for is_toxic in (False, True)
    )
    sampled_df = texts_df.join(
        broadcast(clean_df.limit(max_per_class).union(toxic_df.limit(max_per_class))),
        "doc_id",
    )
    examples_df = sampled_df.groupBy("text", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    hash_columns = {
        "lot": xxhash64("text", "toxic"),
        "fold": pmod(xxhash64("text"), lit(settings.folds)),
    }
    weights = np.array(
        [
            max(class_counts.get(is_toxic, 0) / max_per_class, 1)
            for is_toxic in (False, True)
        ]
    )
    return materialize(examples_df.withColumns(hash_columns), "examples"), weights


def _select_terms(
    examples_df: DataFrame, settings: ToxicitySettings
) -> tuple[pa.Array, np.ndarray]:
    """Return terms and their selection mask, with one column per held-out fold and a last one for the full sample."""

    def extract_terms(texts: pa.Array) -> list:
        counts, terms = count_terms(texts, settings.stem_chars)
        return [to_list_array(counts.terms.offsets, terms.take(counts.terms.values))]

    splits = range(settings.folds + 1)
    count_exprs = [
        count_if((col("fold") != held_out) & (col("toxic") == (name == "toxic"))).alias(
            f"{name}_{held_out}"
        )
        for held_out in splits
        for name in ("toxic", "clean")
    ]
    totals = examples_df.agg(*count_exprs).first()

    def score_association(held_out: int) -> Column:
        toxic_col = f"toxic_{held_out}"
        clean_col = f"clean_{held_out}"
        statistic = _g_statistic(
            col(toxic_col), col(clean_col), totals[toxic_col], totals[clean_col]
        )
        has_min_lift = (
            col(toxic_col) * totals[clean_col]
            >= settings.min_lift * col(clean_col) * totals[toxic_col]
        )
        return when(has_min_lift, statistic).otherwise(-1.0)

    terms_df = map_texts(
        examples_df.select("toxic", "fold", "text"),
        extract_terms,
        "terms array<string>",
    )
    counts_df = (
        terms_df.withColumn("term", explode("terms")).groupBy("term").agg(*count_exprs)
    )
    scored_df = counts_df.select(
        "term", array(*map(score_association, splits)).alias("ratings")
    )
    significant_df = scored_df.where(array_max("ratings") >= settings.min_association)
    table = (
        significant_df.orderBy(element_at("ratings", -1).desc(), "term")
        .limit(settings.max_terms)
        .toArrow()
    )
    scores = pc.list_flatten(table["ratings"]).to_numpy().reshape(-1, len(splits))
    return table["term"].combine_chunks(), scores >= settings.min_association


def _g_statistic(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Compute the G-test (log-likelihood ratio) of independence from a term's counts in toxic and clean examples."""

    def x_log_x(*counts: Column) -> Iterator[Column]:
        return (count * log(greatest(count, lit(1))) for count in counts)

    total = lit(n_toxic + n_clean)
    cells = x_log_x(toxic, clean, n_toxic - toxic, n_clean - clean, total)
    margins = x_log_x(toxic + clean, total - toxic - clean, lit(n_toxic), lit(n_clean))
    return greatest(2 * (sum(cells) - sum(margins)), lit(0.0))


def _term_counts(
    documents: DataFrame, terms: pa.Array, settings: ToxicitySettings
) -> DataFrame:
    def count_batch(texts: pa.Array) -> list:
        counts = count_terms(texts, settings.stem_chars, terms)[0]
        return [
            counts.terms.to_arrow(),
            Ragged(counts.weights, counts.terms.offsets).to_arrow(),
        ]

    return map_texts(documents, count_batch, "terms array<int>, counts array<int>")


def _compute_idf(
    documents: DataFrame, terms: pa.Array, settings: ToxicitySettings
) -> np.ndarray:
    terms_df = _term_counts(documents.select("text"), terms, settings).select(
        explode("terms").alias("term")
    )
    doc_freqs = np.zeros(len(terms))
    for term_id, count in terms_df.groupBy("term").count().collect():
        doc_freqs[term_id] = count
    return 1 + np.log((1 + documents.count()) / (1 + doc_freqs))


def _collect_examples(
    examples_df: DataFrame, terms: pa.Array, settings: ToxicitySettings
) -> tuple[pa.Table, SparseRows]:
    """Collect examples and their term counts in hash (``lot``) order, up to ``max_examples`` and ``max_postings``."""
    counts_df = materialize(_term_counts(examples_df, terms, settings), "example-terms")
    sizes = (
        counts_df.select("lot", size("terms").alias("size"))
        .orderBy("lot")
        .limit(settings.max_examples)
        .toArrow()
    )
    n_examples = np.count_nonzero(
        np.cumsum(sizes["size"].to_numpy()) <= settings.max_postings
    )
    within_limit = (
        col("lot") <= sizes["lot"][n_examples - 1].as_py() if n_examples else lit(False)
    )
    table = counts_df.where(within_limit).toArrow().sort_by("lot")
    term_ids, counts = (
        pc.list_flatten(table[name]).to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    return table, SparseRows(
        Ragged(
            term_ids,
            lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy()),
        ),
        counts,
    )
