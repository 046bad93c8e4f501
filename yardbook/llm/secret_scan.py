"""Detect credentials in text using regex patterns and a randomness score.

Two character-level Markov chains are fitted on labelled samples: one on random strings and one
on ordinary identifiers. A string is flagged as a secret if it is much more likely under the first.
Training and scanning use only built-in functions, and the scan is a single pass with no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    initcap,
    inline,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    rtrim,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
    zeroifnull,
)

from yardbook.llm.expressions import bind, constant_array, match_spans
from yardbook.llm.tables import bounded_sample, read_documents

SAMPLE_DOCS = 2000
SAMPLE_WORDS = 20_000
MIN_LOG_RATIO = 20.0

# Secret kind -> (regex, trailing capture group holding the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = (*PATTERNS, "random")

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"

# Common identifier words, to avoid false positives on code when the corpus contains little of it.
_CODE_WORDS = """
    abstract account add application array async base buffer build cache callback class client
    column command config connection context controller count create current data database debug
    default delete document element error event exception factory field file format function get
    handler header http index input interface item java json key length library list listener load
    local manager max message method module name node null number object option output package
    parse path process property query read request resource response result schema server service
    session set size source src start state static status stream string system table test thread
    timeout type update url user util value version view window write xml
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (random vs. ordinary) for each character transition."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return a non-empty string's log-likelihood ratio; positive means more likely random."""
        lookup = constant_array(f"{ratio:.4f}" for ratio in self.log_ratios).cast(
            "array<double>"
        )
        return aggregate(
            _steps(value), lit(0.0), lambda acc, transition: acc + lookup[transition]
        )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secrets per document as ``kind:start:end``, with counts and a pattern-match digest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scanned_docs = with_secrets(
        docs, fit_randomness_model(generate_labelled_samples(docs)), whole_matches=True
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(formatted, ",")

    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("bigint").alias("n_random"),
    )


def with_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are in code points, end exclusive. An assignment's span covers its value or, with
    ``whole_matches``, everything from the keyword to the end of the value. Spans are sorted by
    start, with ties broken by ``KINDS`` order. A ``random`` span is a run of 16 or more letters,
    digits or ``+/_-`` that scores at least ``min_log_ratio`` and is not already a pattern match.
    A null or empty text has no secrets. Rows are scanned independently, so duplicates are
    preserved and empty input yields empty output.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def find_pattern_spans(pattern: str, group: int, min_length: int) -> Column:
        spans = match_spans(text, pattern, group)
        return F.filter(spans, lambda span: length(span.value) >= min_length)

    def append_random_spans(spans_by_kind: Column) -> Column:
        candidates = match_spans(text, _CANDIDATE_PATTERN)
        random_spans = _pack_spans(
            F.filter(candidates, lambda span: model.score(span.value) >= min_log_ratio)
        )
        pattern_spans = transform(
            spans_by_kind, lambda matches: _pack_spans(matches, whole_matches)
        )
        return array_append(
            pattern_spans,
            array_except(random_spans, _pack_spans(flatten(spans_by_kind))),
        )

    def unpack_spans(packed_spans: Column, kind_index: Column) -> Column:
        return transform(
            packed_spans,
            lambda packed: struct(
                shiftright(packed, 32).cast("int").alias("start"),
                kind_index.alias("kind"),
                packed.bitwiseAND(0xFFFFFFFF).cast("int").alias("end"),
            ),
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = constant_array(KINDS)[span.kind]
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    spans_by_kind = bind(
        array(*(find_pattern_spans(*rule) for rule in PATTERNS.values())),
        append_random_spans,
    )
    sorted_spans = sort_array(flatten(transform(spans_by_kind, unpack_spans)))
    return docs.withColumn("secrets", transform(sorted_spans, resolve_kind_name))


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains, with add-one smoothing, on rows of ``sample`` and ``is_random``.

    Null and empty samples are skipped. If no samples remain, every string scores zero.
    """
    valid_samples = samples.filter(
        (length("sample") > 0) & col("is_random").isNotNull()
    )
    transitions = valid_samples.select(
        "is_random", explode(_steps(col("sample"))).alias("step")
    )
    n_states = len(_ALPHABET) + 1
    counts = Counter()
    state_totals = Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition] = count
        state_totals[is_random, transition // n_states] += count

    def log_prob(is_random: bool, transition: int) -> float:
        return math.log(
            (counts[is_random, transition] + 1)
            / (state_totals[is_random, transition // n_states] + n_states)
        )

    log_ratios = (
        log_prob(True, transition) - log_prob(False, transition)
        for transition in range(n_states * n_states)
    )
    return RandomnessModel(tuple(log_ratios))


def generate_labelled_samples(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_words: int = SAMPLE_WORDS
) -> DataFrame:
    """Generate synthetic samples for ``fit_randomness_model`` when no hand-labelled data exists.

    Ordinary identifiers are built in common naming styles from programming terms and up to
    ``sample_words`` plain words taken from up to ``sample_docs`` documents.
    Random strings are hash digests encoded in the alphabets commonly used for keys.
    """
    word_pattern = lit(r"(?<!\S)[A-Za-z][a-z]{2,23}(?![^\s.,])")
    words = bounded_sample(docs.select("doc_id", "text"), sample_docs, "doc_id").select(
        explode(regexp_extract_all(col("text").cast("string"), word_pattern, 0)).alias(
            "word"
        )
    )
    words = words.select(lower("word").alias("word")).distinct()
    words = (
        words.orderBy(xxhash64("word"))
        .limit(sample_words)
        .withColumn("variant", lit(0))
    )
    code_vocab = constant_array(_CODE_WORDS)
    code_words = docs.sparkSession.range(40, numPartitions=1).select(
        explode(code_vocab), "id"
    )

    def hash_bucket(salt: str, n_buckets: int) -> Column:
        return pmod(xxhash64("word", "variant", lit(salt)), lit(n_buckets)).cast("int")

    word = col("word")
    number = hash_bucket("number", 2100).cast("string")
    prefix, suffix = (
        code_vocab[hash_bucket(salt, len(_CODE_WORDS))] for salt in ("before", "after")
    )
    identifier_styles = [
        word,
        upper(word),
        concat(initcap(word), word),
        concat(prefix, initcap(word), initcap(suffix)),
        concat(initcap(prefix), initcap(word), number),
        concat_ws("_", prefix, word, suffix),
        upper(concat_ws("_", prefix, word, suffix)),
        concat_ws("-", number, hash_bucket("month", 13), word, suffix),
        concat_ws("/", prefix, word, number, suffix),
        concat(repeat(constant_array("-_/+0xX")[hash_bucket("filler", 7)], 4), word),
    ]
    digest = sha2(concat_ws(" ", "word", "variant"), 256)
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    base62 = translate(base64, "+/", "")
    random_styles = [
        base64,
        translate(base64, "+/", "-_"),
        upper(base62),
        lower(base62),
        digest,
    ]

    labelled = [
        struct(array(*styles)[hash_bucket("style", len(styles))], lit(is_random))
        for is_random, styles in ((False, identifier_styles), (True, random_styles))
    ]
    samples = words.union(code_words).select(inline(array(*labelled)))
    return samples.toDF("sample", "is_random")


def _steps(value: Column) -> Column:
    """Encode each character transition as an integer. The start state counts as out-of-alphabet."""
    codes = transform(split(value, ""), lambda char: instr(lit(_ALPHABET), char))

    def encode_transitions(codes: Column) -> Column:
        n_states = len(_ALPHABET) + 1
        return transform(
            codes, lambda code, i: zeroifnull(get(codes, i - 1)) * n_states + code
        )

    return bind(codes, encode_transitions)


def _pack_spans(spans: Column, whole_matches: bool = False) -> Column:
    """Pack the start and end of each value (or match) into a bigint so set operations can hash it."""

    def pack_span(span: Column) -> Column:
        start = span.start if whole_matches else span.end - length(span.value)
        return shiftleft(start.cast("bigint"), 32) + span.end

    return transform(spans, pack_span)
