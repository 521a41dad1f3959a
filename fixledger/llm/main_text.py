"""Main text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node is labelled as a wrapper around the article, article content, or boilerplate (``FURNITURE``). A node's
features define a potential for each (parent state, node state) pair. An upward and a downward pass of sum-product
message passing give exact marginals, and a text block is kept if its article probability exceeds 0.5.
"""

from collections import Counter
from collections.abc import Iterable
from difflib import SequenceMatcher
from itertools import batched, cycle, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from fixledger.functions.expressions import ColumnOrName
from fixledger.llm.batches import apply_text_kernel
from fixledger.llm.dom import parse_blocks
from fixledger.llm.page_features import PageFeatureExtractor
from fixledger.llm.training import Adam

WRAPPER, ARTICLE, FURNITURE = range(3)
BLOCK_SEPARATOR = "\n\n"
_PAGES_PER_STEP, _WEIGHT_DECAY = 50, 0.01


class PageModel(NamedTuple):
    """CRF parameters. Each feature maps to a row of ``weights``: log-potentials by (parent state, node state)."""

    features: dict[str, int]
    weights: np.ndarray


def train_page_model(
    labelled: DataFrame,
    html: str = "html",
    main_text: str = "main_text",
    max_pages: int = 1500,
    max_bytes: int = 32 << 20,
    steps: int = 600,
) -> PageModel:
    """Fit the model by maximum likelihood on a sample limited by ``max_pages`` and ``max_bytes``.

    A page's label is its ground-truth main text, with blank lines between blocks. Rows with a null page or label are
    dropped, and the rest are deduplicated. A model trained on an empty sample extracts no text.
    """
    pages = labelled.select(
        col(html).alias("html"), col(main_text).alias("main_text")
    ).dropna()
    pages = pages.withColumn("draw", xxhash64("html", "main_text"))
    hash_cutoff = (
        pages.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .scalar()
    )
    candidates = pages.filter(col("draw") <= hash_cutoff).distinct()
    running_bytes = F.sum(octet_length("html") + octet_length("main_text")).over(
        Window.orderBy("draw")
    )
    sample = candidates.withColumn("total", running_bytes).filter(
        col("total") <= max_bytes
    )
    return _fit_page_model(sample.select("html", "main_text").collect(), steps)


def extract_main_text(model: PageModel, html: ColumnOrName = "html") -> Column:
    """Extract the article's text blocks from a full page, in document order and separated by blank lines.

    Rows are processed independently. Null pages, empty pages and pages without an article yield an empty string.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        forest = PageForest(page.decode(errors="replace") for page in pages.to_pylist())
        kinds, rows = forest.feature_rows(model.features)
        marginals = forest.pair_marginals(
            _sum_by_group(kinds, model.weights[rows], len(forest.kinds))
        ).sum(axis=1)
        blocks = [
            text * is_article
            for text, is_article in zip(
                forest.texts, (marginals[:, ARTICLE] > 0.5).tolist()
            )
        ]
        texts = [
            BLOCK_SEPARATOR.join(filter(None, blocks[start:end]))
            for start, end in pairwise(forest.offsets)
        ]
        return pa.array(texts, pa.string())

    return apply_text_kernel(extract_batch, "string", html)


class PageForest:
    """The DOM trees of a batch of pages, flattened so that message passing is vectorised one level at a time.

    Nodes with identical features share a *kind*: ``kinds`` holds the distinct ``NodeFeatures``, and ``kind_of`` maps
    each node to its index in that list.
    """

    def __init__(self, pages: Iterable[str]):
        extractor, kinds, kind_of, parents, depths = (
            PageFeatureExtractor(),
            {},
            [],
            [],
            [],
        )
        self.texts, self.offsets = [], [0]
        for nodes in (parse_blocks(page, extractor.stands_apart) for page in pages):
            kind_of += [
                kinds.setdefault(node_features, len(kinds))
                for node_features in extractor.traits(nodes)
            ]
            for node in nodes:
                parents.append(
                    node.parent + self.offsets[-1] if node.parent >= 0 else -1
                )
                depths.append(depths[parents[-1]] + 1 if node.parent >= 0 else 0)
                self.texts.append(node.text)
            self.offsets.append(len(parents))
        self.kinds = list(kinds)
        self.kind_of, self.parents, depths = (
            np.array(column, np.intp) for column in (kind_of, parents, depths)
        )
        self.levels = np.split(
            depths.argsort(kind="stable"), np.bincount(depths).cumsum()
        )[:-1]

    def feature_rows(self, features: dict[str, int]) -> np.ndarray:
        """Return a (kind index, weight row) pair for each known feature of each kind, as two parallel arrays."""
        pairs = (
            (i, name) for i, kind in enumerate(self.kinds) for name in kind.features()
        )
        return (
            np.array(
                [(i, features[name]) for i, name in pairs if name in features], np.intp
            )
            .reshape(-1, 2)
            .T
        )

    def pair_marginals(self, potentials: np.ndarray) -> np.ndarray:
        """Compute each node's joint marginals over (parent state, node state) from the log-potentials of each kind.

        The working arrays have an extra last row for a virtual root above all pages, whose state is ``WRAPPER``.
        """
        messages, marginals = np.zeros((2, len(self.parents) + 1, 3))
        pair_probs = np.empty((len(self.parents), 3, 3))
        for level in reversed(self.levels):
            scores = potentials[self.kind_of[level]] + messages[level, None, :]
            max_scores = np.maximum(
                np.maximum(scores[..., 0], scores[..., 1]), scores[..., 2]
            )
            scores = np.exp(scores - max_scores[..., None])
            totals = np.einsum("nps->np", scores)
            pair_probs[level] = scores / totals[..., None]
            np.add.at(messages, self.parents[level], max_scores + np.log(totals))
        marginals[-1, WRAPPER] = 1
        for level in self.levels:
            pair_probs[level] = joint = (
                pair_probs[level] * marginals[self.parents[level], :, None]
            )
            marginals[level] = np.einsum("nps->ns", joint)
        return pair_probs

    def true_states(self, main_texts: Iterable[str]) -> np.ndarray:
        """Return each node's ground-truth state. An article is rooted at the lowest common ancestor of its blocks."""
        states = np.full(len(self.parents), FURNITURE)
        for main_text, (start, end) in zip(main_texts, pairwise(self.offsets)):
            blocks = [i for i in range(start, end) if self.texts[i]]
            expected = [
                " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
            ]
            matches = SequenceMatcher(
                None, [self.texts[i] for i in blocks], expected, False
            ).get_matching_blocks()
            match_counts = Counter(
                i for first, _, size in matches for i in blocks[first : first + size]
            )
            total_matches, state = len(match_counts), ARTICLE
            for i in range(end - 1, start - 1, -1):
                if match_counts[i]:
                    match_counts[self.parents[i]] += match_counts[i]
                    states[i], state = state, (
                        WRAPPER if match_counts[i] == total_matches else state
                    )
        return states


def _fit_page_model(sample: list[tuple[str, str]], steps: int) -> PageModel:
    """Minimise the negative log-likelihood with Adam. The gradient is expected minus observed state-pair counts."""
    batches = [
        (PageForest(html for html, _ in pages), pages)
        for pages in batched(sample, _PAGES_PER_STEP)
    ]
    feature_counts = Counter(
        name
        for forest, _ in batches
        for kind in forest.kinds
        for name in kind.features()
    )
    features = {
        name: row
        for row, name in enumerate(
            name for name, count in feature_counts.items() if count > 1
        )
    }
    training_batches = [
        (
            forest,
            np.append(forest.true_states(text for _, text in pages), WRAPPER),
            *forest.feature_rows(features),
        )
        for forest, pages in batches
    ]

    weights = np.zeros((len(features), 3, 3))
    optimiser = Adam([weights], 0.1, steps)
    for forest, states, kinds, rows in islice(cycle(training_batches), steps):
        node_grads = forest.pair_marginals(
            _sum_by_group(kinds, weights[rows], len(forest.kinds))
        )
        node_grads[np.arange(len(node_grads)), states[forest.parents], states[:-1]] -= 1
        kind_grads = _sum_by_group(forest.kind_of, node_grads, len(forest.kinds))
        optimiser.step(
            [
                _sum_by_group(rows, kind_grads[kinds], len(features))
                + _WEIGHT_DECAY * weights
            ]
        )
    return PageModel(features, weights)


def _sum_by_group(
    group_ids: np.ndarray, matrices: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the 3x3 matrices within each group."""
    cell_sums = [
        np.bincount(group_ids, cell, n_groups) for cell in matrices.reshape(-1, 9).T
    ]
    return np.stack(cell_sums, axis=1).reshape(-1, 3, 3)
