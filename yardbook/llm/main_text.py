"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

A page is a sequence of leaf blocks, each encoded by its tag path and hashed words. A bidirectional
LSTM labels blocks in context, so it keeps a short line in an article and drops a long one in a
sidebar. The model is fitted on a bounded sample; extraction needs no shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from yardbook.llm.descent import Adam
from yardbook.llm.html_blocks import Page, parse_page
from yardbook.llm.lstm import BiLstmTagger
from yardbook.llm.page_layouts import LabelledPage, generate_labelled_pages
from yardbook.llm.tables import bounded_sample, read_pages
from yardbook.llm.tasks import Columns, with_computed_columns
from yardbook.llm.words import split_words

SAMPLE_PAGES = 100
SAMPLE_PAGE_CHARS = 100_000
NUM_LAYOUTS = 3000
TRAINING_BLOCKS = 60_000

_PATH_MARKS, _WORD_BUCKETS = 256, 64
_WIDTH, _HIDDEN = 32, 16
_EPOCHS, _BATCH_PAGES, _RATE = 12, 48, 0.02
_BLOCK_BATCH_SIZE = 8192

# Zero the word features of this fraction of training blocks so the model can't rely on text alone.
_WORD_DROPOUT = 0.3


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network and the vocabulary mapping each mark to its tag-path feature index."""

    marks: dict[str, int]
    network: BiLstmTagger

    def label(self, pages: Sequence[Page]) -> np.ndarray:
        """Return a boolean mask over all blocks, in order, that is true for main text."""
        embedded = [
            self.network.embed(batch)
            for batch in _iter_feature_batches(pages, self.marks)
        ]
        if not embedded:
            return np.zeros(0, bool)
        lengths = np.array([len(page.texts) for page in pages])
        return self.network.logits(np.vstack(embedded), lengths) > 0


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text and its character count for each page."""
    pages_df = read_pages(spark, data_dir).select("page_id", "url", "html")
    return with_main_text(pages_df, learn_from_pages(pages_df)).drop("html")


def with_main_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add or replace ``text`` and ``n_chars`` with the main text of the full ``html`` and its length.

    Main-text blocks are joined with a space, in document order. The text is empty for null or empty
    HTML and for boilerplate-only pages. Rows are processed independently, so duplicates are kept
    and empty input gives empty output.
    """
    html = col("html").cast("string")
    extract_fn = partial(_extract_main_text, labeller)
    return with_computed_columns(
        pages_df, [html], "text string, n_chars bigint", extract_fn
    )


def learn_from_pages(
    pages_df: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_chars: int = SAMPLE_PAGE_CHARS,
    layouts: int = NUM_LAYOUTS,
) -> BlockLabeller:
    """Fit a labeller on automatically generated labels (see ``page_layouts``).

    Samples at most ``sample_pages`` pages, skipping those over ``sample_page_chars`` characters.
    """
    html_df = pages_df.select(col("html").cast("string"))
    sample_df = bounded_sample(
        html_df.filter(length("html") <= sample_page_chars), sample_pages, "html"
    )
    return fit_labeller(
        generate_labelled_pages([row.html for row in sample_df.collect()], layouts)
    )


def fit_labeller(
    labelled_pages: Iterable[LabelledPage],
    training_blocks: int = TRAINING_BLOCKS,
    seed: int = 0,
) -> BlockLabeller:
    """Train on the shortest labelled pages, up to a total of ``training_blocks`` blocks."""
    examples = sorted(
        (pair for pair in labelled_pages if pair[1]), key=lambda pair: len(pair[1])
    )
    lengths = np.array([len(labels) for _, labels in examples], int)
    lengths = lengths[np.cumsum(lengths) <= training_blocks]
    if not len(lengths):
        raise ValueError("There is no labelled page to train on.")
    pages, labels = zip(*examples[: len(lengths)])
    mark_counts = Counter(
        mark for page in pages for mark in sorted(set().union(*_get_scoped_marks(page)))
    )
    vocab = {
        mark: index
        for index, (mark, _) in enumerate(mark_counts.most_common(_PATH_MARKS))
    }
    features, labels = np.vstack(
        list(_iter_feature_batches(pages, vocab))
    ), np.concatenate(labels)

    rng = np.random.default_rng(seed)
    offsets = np.r_[0, np.cumsum(lengths)]
    network = BiLstmTagger(features.shape[1], _WIDTH, _HIDDEN, rng)
    optimizer = Adam(network.parameters, _RATE)
    for epoch in range(_EPOCHS):
        optimizer.rate = _RATE * (1 - epoch / _EPOCHS)
        for start in rng.permutation(np.arange(0, len(pages), _BATCH_PAGES)):
            batch_lengths = lengths[start : start + _BATCH_PAGES]
            rows = offsets[start] + np.arange(batch_lengths.sum())
            batch = features[rows]
            batch[rng.random(len(rows)) < _WORD_DROPOUT, -_WORD_BUCKETS:] = 0
            optimizer.step(network.gradients(batch, batch_lengths, labels[rows]))
    return BlockLabeller(vocab, network)


def _extract_main_text(labeller: BlockLabeller, htmls: pa.Array) -> Columns:
    pages = [parse_page(html) for html in htmls.to_pylist()]
    is_main = iter(labeller.label(pages).tolist())
    texts = [" ".join([text for text in page.texts if next(is_main)]) for page in pages]
    return {"text": texts, "n_chars": list(map(len, texts))}


def _iter_feature_batches(
    pages: Sequence[Page], vocab: dict[str, int]
) -> Iterator[np.ndarray]:
    """Yield block features in bounded batches: tag path, text statistics and hashed words."""
    paths = [path for page in pages for path in _encode_tag_paths(page, vocab)]
    texts = [text for page in pages for text in page.texts]
    link_densities = [density for page in pages for density in page.linked_shares]
    for start in range(0, len(texts), _BLOCK_BATCH_SIZE):
        rows = slice(start, start + _BLOCK_BATCH_SIZE)
        words = split_words(pc.utf8_lower(pa.array(texts[rows])))
        count = len(words.counts)
        path = np.unpackbits(np.frombuffer(b"".join(paths[rows]), np.uint8)).reshape(
            count, -1
        )
        buckets = words.owners * _WORD_BUCKETS + (
            words.hashes.view(np.int64) & _WORD_BUCKETS - 1
        )
        bucket_counts = np.bincount(buckets, minlength=count * _WORD_BUCKETS).reshape(
            count, -1
        )
        text_stats = (
            np.ones(count),
            np.log1p(words.counts) / 4,
            link_densities[rows],
            [text.endswith((".", "!", "?")) for text in texts[rows]],
        )
        columns = [
            path,
            np.column_stack(text_stats),
            bucket_counts / np.maximum(words.counts, 3)[:, None],
        ]
        yield np.hstack(columns, dtype=np.float32)


def _encode_tag_paths(page: Page, vocab: dict[str, int]) -> list[bytes]:
    """Encode each block's root-to-leaf path as a bitmask of the marks in ``vocab``."""
    paths = [0]
    for parent, element_marks in zip(page.parents[1:], _get_scoped_marks(page)[1:]):
        path = paths[parent]
        for mark in element_marks:
            if mark in vocab:
                path |= 1 << vocab[mark]
        paths.append(path)
    return [paths[leaf].to_bytes(_PATH_MARKS // 8) for leaf in page.leaves]


def _get_scoped_marks(page: Page) -> list[tuple[str, ...]]:
    """Return each element's marks, prefixed with ``frame`` if the element contains every block.

    This distinguishes a page-wide wrapper, such as an enclosing form, from an ordinary element.
    """

    def iter_ancestors(element: int) -> Iterator[int]:
        while element:
            yield element
            element = page.parents[element]

    marks = page.marks.copy()
    if page.leaves:
        for wrapper in set(iter_ancestors(page.leaves[0])).intersection(
            iter_ancestors(page.leaves[-1])
        ):
            marks[wrapper] = tuple(f"frame {mark}" for mark in marks[wrapper])
    return marks
