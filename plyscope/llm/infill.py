"""Build fill-in-the-middle (FIM) examples, which train a left-to-right model to generate text between a prefix and suffix.

Each selected text is split at two token boundaries, and its middle is moved to the end (Bavarian et al., 2022). The
boundaries are sampled by rank and resolved to offsets using the text's :mod:`~plyscope.llm.rank_index`. All sampling
is derived from a hash of the seed and ``doc_id``, so task retries produce the same examples. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.llm.rank_index import build_boundary_index, offset_at, token_count
from plyscope.llm.tasks import unique_column_name, sanitized_text, with_text

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class InfillConfig:
    """FIM settings: the ``percent`` of texts to transform, the suffix-first share of those, and the three markers."""

    seed: int = 0
    percent: int = 50
    suffix_first_percent: int = 50
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        has_nested_markers = any(
            left in right for left, right in permutations(self.markers, 2)
        )
        marker_pairs = product(self.markers, repeat=2)
        if has_nested_markers or any(
            right.startswith(left[offset:])
            for left, right in marker_pairs
            for offset in range(1, len(left))
        ):
            raise ValueError(
                f"The markers {self.markers} can overlap, so examples could not be restored."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle

    def arranged(
        self, text: Column, form: Column, prefix_chars: Column, middle_chars: Column
    ) -> Column:
        """Format the text as an example in the given ``form``."""
        prefix = F.lit(self.prefix), F.substr(text, F.lit(1), prefix_chars)
        middle = F.lit(self.middle), F.substr(text, prefix_chars + 1, middle_chars)
        suffix = F.lit(self.suffix), F.substr(text, prefix_chars + middle_chars + 1)
        example = F.when(form == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        return example.when(
            form == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle)
        ).otherwise(text)

    def restored(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from an example in the given ``form``."""

        def extract_between(start_marker: str, end_marker: str) -> Column:
            return F.substring_index(
                F.substring_index(output, end_marker, 1), start_marker, -1
            )

        middle = F.substring_index(output, self.middle, -1)
        prefix_first = F.concat(
            extract_between(self.prefix, self.suffix),
            middle,
            extract_between(self.suffix, self.middle),
        )
        suffix_first = F.concat(
            extract_between(self.prefix, self.middle),
            middle,
            extract_between(self.suffix, self.prefix),
        )
        return (
            F.when(form == PREFIX_FIRST, prefix_first)
            .when(form == SUFFIX_FIRST, suffix_first)
            .otherwise(output)
        )


def build_infill_examples(
    docs: DataFrame, config: InfillConfig = InfillConfig(), index: Column | None = None
) -> DataFrame:
    """Return each document's token count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A text that is null, empty or contains a marker always stays ``plain``; both lengths are null for plain rows. The
    prefix, middle and suffix may each be empty. Rows with the same id get the same random values, and a null id is
    treated as an empty string. ``index`` is a precomputed :func:`~plyscope.llm.rank_index.build_boundary_index`
    column for the texts; if omitted, it is built on the fly.
    """
    examples = _build_examples(docs, config, index, F.col("doc_id"))
    return examples.select(
        F.col("row").alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
    )


def apply_fill_in_middle(
    docs: DataFrame, config: InfillConfig = InfillConfig(), index: Column | None = None
) -> DataFrame:
    """Replace each text with its :func:`build_infill_examples` output. All rows are kept, and null texts stay null."""
    output_col = unique_column_name(docs, "output")
    fim_text = F.when(F.col("form") != PLAIN, F.col("output"))
    examples = _build_examples(docs, config, index, F.struct("*")).select(
        "row.*", fim_text.alias(output_col)
    )
    return with_text(examples, F.col(output_col)).drop(output_col)


def _build_examples(
    docs: DataFrame, config: InfillConfig, index: Column | None, passthrough: Column
) -> DataFrame:
    seeded_id = F.concat_ws(
        "", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")
    )
    input_columns = (
        passthrough,
        sanitized_text(),
        build_boundary_index() if index is None else index,
        F.sha2(seeded_id, 256),
    )
    text, index, n, form = map(F.col, ("text", "index", "n", "form"))
    rand_split_a, rand_split_b, rand_apply, rand_order = (
        F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long")
        for i in range(4)
    )
    has_marker = F.greatest(*map(text.contains, config.markers))
    plain_case = F.when(
        (n == 0) | (rand_apply % 100 >= config.percent) | has_marker, PLAIN
    )
    sampled_columns = {
        "form": plain_case.when(
            rand_order % 100 < config.suffix_first_percent, SUFFIX_FIRST
        ).otherwise(PREFIX_FIRST),
        "start": F.least(rand_split_a % (n + 1), rand_split_b % (n + 1)),
        "end": F.greatest(rand_split_a % (n + 1), rand_split_b % (n + 1)),
    }
    return (
        docs.select(*input_columns)
        .toDF("row", "text", "index", "digest")
        .withColumn("n", token_count(index))
        .withColumns(sampled_columns)
        .withColumns(
            {
                boundary: F.when(form != PLAIN, offset_at(index, F.col(boundary)))
                for boundary in ("start", "end")
            }
        )
        .withColumns(
            {
                "prefix_chars": F.col("start"),
                "middle_chars": F.col("end") - F.col("start"),
            }
        )
        .withColumn(
            "output",
            config.arranged(text, form, F.col("prefix_chars"), F.col("middle_chars")),
        )
    )
