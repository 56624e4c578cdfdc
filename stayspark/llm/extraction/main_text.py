"""Train the block labeller on a sample of pages and extract the main text of every page."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length

from stayspark.llm.batches import Batches, slice_batches
from stayspark.llm.extraction.blocks import parse_page
from stayspark.llm.extraction.examples import (
    Example,
    SyntheticPageGenerator,
    self_labelled,
)
from stayspark.llm.extraction.labeller import Inputs, ForwardPass, Weights, fit
from stayspark.llm.frames import text_or_empty, sample_for_training
from stayspark.llm.hashing import RollingHasher


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Collects at most ``max_pages`` pages of up to ``max_page_bytes`` each."""

    max_pages: int = 200
    max_page_bytes: int = 200_000
    layouts: int = 5000
    blocks_per_example: int = 64  # longer pages are split into multiple examples
    steps: int = 800
    pages_per_step: int = 24
    seed: int = 0


def train_extractor(
    pages: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    labelled: Sequence[Example] = (),
) -> Weights:
    """Train on sampled pages with article markup, synthetic pages and ``labelled`` examples.

    If ``pages`` is empty, the synthetic pages are sufficient to handle conventional markup.
    """
    sample_df = sample_for_training(
        pages.select("page_id", "html"), "page_id", config.max_pages
    )
    sample_df = sample_df.filter(octet_length("html") <= config.max_page_bytes)
    parsed = [
        parse_page(html).blocks
        for html in sorted(row.html for row in sample_df.collect())
    ]
    words = [
        word for blocks in parsed for block in blocks for word in block.text.split()
    ]
    generator = SyntheticPageGenerator(words, config.seed)
    examples = [generator.draw() for _ in range(config.layouts)]
    weak_examples = list(filter(None, map(self_labelled, parsed)))
    augmented = [
        (generator.with_texts_swapped(blocks), labels)
        for blocks, labels in weak_examples
    ]
    chunk_size = config.blocks_per_example
    for blocks, labels in (*weak_examples, *augmented, *labelled):
        examples += zip(batched(blocks, chunk_size), batched(labels, chunk_size))
    return fit(examples, config.steps, config.pages_per_step, config.seed)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Extract the main text of each page.

    Returns one row per page with ``page_id``, ``url``, ``text``, ``n_chars`` and
    ``declared_language``. ``text`` holds the blocks classified as main text, in page order, one per
    line. The full ``html`` is parsed, however long or malformed; null HTML and pages without an
    article yield an empty string. Ids and URLs pass through even if null or duplicated, and other
    columns are dropped.
    """

    def extract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = RollingHasher()
        for batch in slice_batches(batches, "html"):
            blocks, languages = zip(*map(parse_page, batch["html"].to_pylist()))
            is_main = iter(
                (ForwardPass(weights, Inputs.of(blocks, hasher)).logits > 0).tolist()
            )
            main_blocks = (
                compress(page, list(islice(is_main, len(page)))) for page in blocks
            )
            texts = ["\n".join(block.text for block in page) for page in main_blocks]
            yield (
                batch.drop_columns("html")
                .append_column("text", pa.array(texts, pa.string()))
                .append_column("declared_language", pa.array(languages, pa.string()))
            )

    return (
        pages.select(
            col("page_id").cast("long"), "url", text_or_empty("html").alias("html")
        )
        .mapInArrow(
            extract_partition,
            "page_id long, url string, text string, declared_language string",
        )
        .withColumn("n_chars", length("text").cast("long"))
        .select("page_id", "url", "text", "n_chars", "declared_language")
    )
