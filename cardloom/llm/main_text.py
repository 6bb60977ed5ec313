"""Extract the main text of web pages by scoring DOM nodes with gradient-boosted trees.

The model predicts the log odds that each node contains main text. Decoding then selects the
ancestor-closed set of nodes with the highest total, so a paragraph cannot be kept inside a dropped
comment box, and a low-scoring wrapper is kept if its paragraphs score high enough. The model is
trained with Spark ML. Inference runs in the task that parses the page, which avoids shuffling nodes
or text.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, xxhash64

from cardloom.errors import ModelLoadError
from cardloom.llm.dom import parse_page
from cardloom.llm.node_features import Forest, node_features
from cardloom.llm.page_layouts import SyntheticPageBuilder
from cardloom.llm.sampling import hash_sample
from cardloom.llm.text_arrays import text_as_bytes, slice_text_batches
from cardloom.sources import storage
from cardloom.sources.releases import get_latest_release, new_release
from cardloom.sources.tables import create_literal_df
from cardloom.workspace import checkpoint, ensure_min_partitions

MAX_FIT_PAGES = 800
FIT_PARTITIONS = 4
SLICE_BYTES = 1 << 20
MAIN_LABEL_PATTERN = re.compile(r'data-main="([01])"')
TREES_FOLDER = "node_trees"
FEATURES_FILE = "node_features.json"


@dataclass(frozen=True)
class NodeScorer:
    """Boosted trees flattened into node arrays; both children of a leaf point back to the leaf."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, model: GBTClassificationModel) -> "NodeScorer":
        """Parse the trees from the model's debug string, which lists their nodes depth first."""
        matches = re.finditer(
            r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", model.toDebugString
        )
        nodes = []

        def parse_subtree(weight: float) -> int:
            node_id, (feature, threshold, value) = len(nodes), next(matches).groups()
            nodes.append((0, 0.0, (node_id, node_id), 2 * weight * float(value or 0)))
            if value is None:
                children = (parse_subtree(weight), parse_subtree(weight))
                nodes[node_id] = (int(feature), float(threshold), children, 0.0)
            return node_id

        roots = np.array([parse_subtree(weight) for weight in model.treeWeights])
        return cls(roots, *map(np.array, zip(*nodes)), model.getMaxDepth())

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of containing main text for each row of the feature matrix."""
        totals = np.zeros(len(matrix))
        row_starts = np.arange(len(matrix)) * matrix.shape[1]
        for root in self.roots:
            node_ids = np.full(len(matrix), root)
            for _ in range(self.depth):
                is_right = (
                    matrix.take(row_starts + self.features[node_ids])
                    > self.thresholds[node_ids]
                )
                node_ids = self.children.take(2 * node_ids + is_right)
            totals += self.values[node_ids]
        return totals


def compose_labelled_pages(pages: DataFrame, n_pages: int = MAX_FIT_PAGES) -> DataFrame:
    """Generate about ``n_pages`` labelled synthetic pages from the text of hash-sampled pages."""
    sampled = hash_sample(
        pages.select(text_as_bytes("html")), "html", n_pages
    ).distinct()
    sampled = checkpoint(sampled.withColumn("seed", xxhash64("html")))
    n_sampled = sampled.count()
    if not n_sampled:
        sampled = create_literal_df(
            pages.sparkSession, [(b"", 0)], "html BINARY, seed BIGINT"
        )
    compose = partial(_compose_page_batches, ceil(n_pages / max(n_sampled, 1)))
    return checkpoint(sampled.mapInArrow(compose, "html STRING"))


def fit_node_model(
    labelled_pages: DataFrame,
    max_pages: int = MAX_FIT_PAGES,
    n_trees: int = 20,
    depth: int = 7,
) -> GBTClassificationModel:
    """Fit the model on at most ``max_pages`` labelled pages, sampled by a hash of ``html``.

    Text takes its label from the nearest enclosing element with ``data-main="1"`` or
    ``data-main="0"``. Text with no such element is not main text.
    """
    sampled = hash_sample(
        labelled_pages.select(text_as_bytes("html")), "html", max_pages
    )
    nodes = sampled.repartition(FIT_PARTITIONS).mapInArrow(
        _training_example_batches, "label DOUBLE, features ARRAY<FLOAT>"
    )
    examples = checkpoint(nodes).withColumn("features", array_to_vector("features"))
    return GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.4, seed=0).fit(
        examples
    )


def save_node_model(
    spark: SparkSession, model: GBTClassificationModel, folder: str
) -> None:
    """Replace the model in ``folder``. Readers see the previous model until the save completes."""
    with new_release(spark, folder) as release:
        model.save(f"{release}/{TREES_FOLDER}")
        storage.write_text(
            spark, f"{release}/{FEATURES_FILE}", json.dumps(_get_feature_names())
        )


def load_node_model(spark: SparkSession, folder: str) -> GBTClassificationModel | None:
    """Load the latest model from ``folder``, or return None if no save has completed there.

    Trees reference features by position, so a model fitted on different features is rejected.
    """
    release = get_latest_release(spark, folder, FEATURES_FILE)
    if release is None:
        return None
    try:
        feature_names = json.loads(
            storage.read_text(spark, f"{release}/{FEATURES_FILE}")
        )
        model = GBTClassificationModel.load(f"{release}/{TREES_FOLDER}")
    except (ValueError, PySparkException, Py4JJavaError) as error:
        raise ModelLoadError(
            f"The node model in {folder} is incomplete or damaged."
        ) from error
    if feature_names != _get_feature_names():
        raise ModelLoadError(
            f"The node model in {folder} has other features; fit a new one."
        )
    return model


def extract_main_text(pages: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html``, and ``n_chars`` for each row.

    Character references are decoded, whitespace runs within a block collapse to one space, and
    blocks are joined by newlines in document order; ``<br>`` also ends a block.

    Null or empty HTML, or HTML without main text, yields an empty string. Pages are parsed in full,
    however long, deeply nested or malformed. A subtree whose total score is exactly zero is
    dropped. Rows are processed independently, so duplicate rows and null ids or URLs are preserved.
    Other columns are ignored, and empty input yields empty output.
    """
    url = col("url").cast("string")
    html_df = ensure_min_partitions(
        pages.select(col("page_id").cast("bigint"), url, text_as_bytes("html"))
    )
    extract = partial(_extract_text_batches, NodeScorer.of(model))
    text_df = html_df.mapInArrow(extract, "page_id BIGINT, url STRING, text STRING")
    return text_df.withColumn("n_chars", length("text").cast("bigint"))


def select_best_subtree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return a mask of the highest-scoring ancestor-closed nodes; parents must precede children."""
    gains = list(log_odds)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    is_selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        is_selected[node] &= is_selected[parent]
    return is_selected


def get_node_labels(forest: Forest) -> np.ndarray:
    """Return whether each node's own text is labelled as main text."""
    is_main = []
    attributes = (attrs for page in forest.pages for attrs in page.attributes)
    for node, (parent, attrs) in enumerate(zip(forest.parents, attributes)):
        label_match = MAIN_LABEL_PATTERN.search(attrs)
        is_main.append(
            label_match[1] == "1" if label_match else parent != node and is_main[parent]
        )
    return np.array(is_main)


def _get_feature_names() -> list[str]:
    return list(node_features(Forest.of([parse_page("")])))


def _featurize_pages(htmls: pa.Array) -> tuple[Forest, np.ndarray, np.ndarray]:
    """Return the parsed pages, a mask of the nodes with text, and those nodes' feature matrix."""
    forest = Forest.of(
        [parse_page(html.decode(errors="replace")) for html in htmls.to_pylist()]
    )
    features = node_features(forest)
    has_text = features["chars"] > 0
    return (
        forest,
        has_text,
        np.array(list(features.values()), np.float32).T[has_text].copy(),
    )


def _compose_page_batches(
    n_each: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html", SLICE_BYTES):
        synthetic_pages = []
        for html, seed in zip(batch["html"].to_pylist(), batch["seed"].to_pylist()):
            page = parse_page(html.decode(errors="replace"))
            lines = page.lines([True] * len(page.tags))
            synthetic_pages += [
                SyntheticPageBuilder(lines, seed + i).page() for i in range(n_each)
            ]
        yield pa.record_batch({"html": synthetic_pages})


def _training_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html", SLICE_BYTES):
        forest, has_text, matrix = _featurize_pages(batch["html"])
        has_main_text = forest.below(forest.own_text()[0] * get_node_labels(forest)) > 0
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        features = pa.ListArray.from_arrays(offsets, matrix.ravel())
        yield pa.record_batch(
            {"label": has_main_text[has_text].astype(float), "features": features}
        )


def _extract_text_batches(
    scorer: NodeScorer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html", SLICE_BYTES):
        forest, has_text, matrix = _featurize_pages(batch["html"])
        log_odds = np.zeros(len(has_text))
        log_odds[has_text] = scorer.log_odds(matrix)
        is_selected = select_best_subtree(forest.parents.tolist(), log_odds.tolist())
        texts = [
            "\n".join(page.lines(is_selected[start:end]))
            for page, (start, end) in zip(forest.pages, pairwise(forest.offsets))
        ]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )
