"""Secret detection in text: broad regexes find candidates, and a random forest filters out false positives.

The features are a candidate's length, entropy, character class transitions and dictionary word coverage, plus
the words in its path and surrounding context.
"""

import hmac
import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)

from fixledger.llm.batches import apply_text_kernel

# The last capture group of each pattern is the candidate. When matches overlap, the earlier pattern takes precedence,
# except that ``ENCLOSING_KINDS`` matches may contain nested candidates (e.g. a quoted connection string).
PATTERNS = {
    "private_key": r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----(?:[^-]++|-(?!----))*+-----END [A-Z ]+-----)",
    "url_password": r"://[^\s/:@]*+:([^\s/@]++)@",
    "quoted": r"""[=:](?<=[\w"' \]].)>?[ \t]*+(["'])((?:\\.|(?!\1)[^\\\n])++)\1""",
    "element": r"<[A-Za-z][\w:.-]*+>([^<>\r\n]++)</",
    "setting": r"""=(?<=[A-Z]{2}.)([^\s"'=:;]++(?: [^\s=:;#]++)++)(?![^\r\n])""",
    "assignment": r"""[=:](?<=[\w"' \]].)>?[ \t]*+["']?(?!//|=)([^\s"',;]++)""",
    "token": r"(?<![\w+/-])([\w+/-]{20,}(?:\.[\w-]{10,}){0,2}={0,2})",
}
ENCLOSING_KINDS = ("quoted", "element", "setting")
# Keywords that commonly precede a credential, and keywords that precede a harmless value that may look like one.
SECRET_WORDS = frozenset(
    "token key apikey secret password passwd pwd pass passphrase auth authorization bearer credentials".split()
)
HARMLESS_WORDS = frozenset(
    """commit revision sha md checksum hash digest etag integrity uuid guid id version public pub ssh certificate image
    url path file name user username host server database type length policy timeout expiry field""".split()
)
# Words common in placeholders and identifiers. Always included in the model's dictionary.
PLACEHOLDER_WORDS = frozenset(
    """your here example sample dummy fake test change changeme insert replace placeholder redacted none null api
    true false required optional string todo""".split()
)

CONTEXT_CHARS = 60
# Context cues that appear in fewer findings than this only add noise to the model.
_MIN_CUE_FINDINGS = 10
_FINDING_COLUMNS = ("candidate", "path", "before", "after")
_CANDIDATES_SCHEMA = "array<struct<start:long,end:long,kind:string,candidate:string,before:string,after:string>>"
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_JOINT = re.compile(r"\W*\Z")
_IN_URL = re.compile(r"(://)\S*\Z")
# Matches a reference to a value stored elsewhere: a variable, template, function call or path.
_REFERENCE = re.compile(
    r"\$\{.*|\$\w+|\$\(.*|\{\{.*|<.*>|%\w+%|[\w.]+[(\[].*|(?:[~.]?|\w+:/)(?:/[\w.-]+){2,}/?"
)
_WORD_LENGTHS = range(16, 2, -1)
_TRANSITIONS = list(product("aA0.", repeat=2))


class SecretModel(NamedTuple):
    """A random forest with its dictionary and context cues. If ``forest`` is None, all candidates score ``prior``."""

    dictionary: frozenset[str]
    cues: list[str]
    forest: RandomForestClassificationModel | None = None
    prior: float = 1.0


def find_candidates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "path"
) -> DataFrame:
    """Return one row per candidate credential, scanning each text in full regardless of length.

    The result has ``doc_id``, ``path``, character offsets ``start`` (0-based) and ``end`` (exclusive), the pattern
    ``kind``, the ``candidate`` and its ``before`` and ``after`` context. Other columns are ignored. Null and empty
    texts yield no rows, null ids and paths are preserved, and duplicate rows yield duplicate candidates.
    """
    patterns = {
        kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
    }
    string_fields = [
        (name, pa.string()) for name in ("kind", "candidate", "before", "after")
    ]
    arrow_type = pa.list_(
        pa.struct([("start", pa.int64()), ("end", pa.int64()), *string_fields])
    )

    def kernel(texts: pa.Array) -> pa.Array:
        decoded = (data.decode(errors="replace") for data in texts.to_pylist())
        return pa.array(
            [_match_candidates(content, patterns) for content in decoded], arrow_type
        )

    matches = docs.select(
        doc_id, path, apply_text_kernel(kernel, _CANDIDATES_SCHEMA, text)
    ).toDF("doc_id", "path", "found")
    return matches.select("doc_id", "path", inline("found"))


def train_secret_model(
    findings: DataFrame,
    label: str = "is_secret",
    dictionary: Iterable[str] = (),
    max_rows: int = 10_000,
    max_cues: int = 96,
    num_trees: int = 40,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on a sample of at most ``max_rows`` labelled rows from ``find_candidates``.

    Context words from the sample are added to ``dictionary``. Rows with a null label and duplicate rows are dropped.
    With no negative examples the model accepts every candidate; with only negative examples it rejects them all.
    """
    labelled = (
        findings.select(*_FINDING_COLUMNS, col(label).cast("double").alias("label"))
        .dropna(subset="label")
        .distinct()
    )
    sample = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_rows)
    rows = sample.drop("candidate").fillna("").collect()

    context_words = (
        word for row in rows for word in _split_words(f"{row.before} {row.after}")
    )
    vocabulary = frozenset(
        [*context_words, *map(str.lower, dictionary), *PLACEHOLDER_WORDS, *SECRET_WORDS]
    )
    cue_counts = Counter(
        cue
        for row in rows
        for cue in sorted(_extract_context_cues(row.path, row.before, row.after))
    )
    model = SecretModel(
        vocabulary,
        [
            cue
            for cue, count in cue_counts.most_common(max_cues)
            if count >= _MIN_CUE_FINDINGS
        ],
    )
    if len(labels := {row.label for row in rows}) < 2:
        return model._replace(prior=max(labels, default=1.0))
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=12, featureSubsetStrategy="onethird", seed=seed
    )
    forest = classifier.fit(
        sample.select("label", _feature_vector(model).alias("features"))
    )
    # Copy to drop the training summary: it references the session, which is not serializable after observing metrics.
    return model._replace(forest=forest.copy())


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
    path: str = "path",
    digest_key: bytes | None = None,
) -> DataFrame:
    """Return the rows of ``find_candidates`` whose ``probability`` of being a secret is at least ``threshold``.

    The output omits the secret and its context. If ``digest_key`` is given, ``secret_hmac`` identifies equal secrets.
    Anyone with the key can test guesses against the HMAC, so do not distribute the key with the report.
    """
    candidates = find_candidates(docs, doc_id, text, path)
    if model.forest is None:
        scored = candidates.withColumn("probability", lit(model.prior))
    else:
        scored = model.forest.transform(
            candidates.withColumn("features", _feature_vector(model))
        )
        scored = scored.withColumn("probability", vector_to_array("probability")[1])

    def compute_hmacs(secrets: pa.Array) -> pa.Array:
        return pa.array(
            [
                hmac.digest(digest_key, secret, "sha256").hex()
                for secret in secrets.to_pylist()
            ]
        )

    hmac_cols = (
        [apply_text_kernel(compute_hmacs, "string", "candidate").alias("secret_hmac")]
        if digest_key
        else []
    )
    detected = scored.filter(col("probability") >= threshold)
    return detected.select(
        "doc_id", "path", "start", "end", "kind", "probability", *hmac_cols
    )


def _match_candidates(text: str, patterns: dict[str, re.Pattern]) -> list[tuple]:
    candidates = []
    matched_mask = bytearray(len(text))
    for kind, pattern in patterns.items():
        for start, end in (
            match.span(pattern.groups) for match in pattern.finditer(text)
        ):
            if matched_mask.find(1, start, end) < 0:
                mask_length = 1 if kind in ENCLOSING_KINDS else end - start
                matched_mask[start : start + mask_length] = b"\1" * mask_length
                context = (
                    text[max(0, start - CONTEXT_CHARS) : start],
                    text[end : end + CONTEXT_CHARS],
                )
                candidates.append((start, end, kind, text[start:end], *context))
    return sorted(candidates)


def _feature_vector(model: SecretModel) -> Column:
    dictionary = model.dictionary
    known_cues = model.cues
    builtin_words = PLACEHOLDER_WORDS | SECRET_WORDS

    def extract_features(
        candidate: str, path: str, before: str, after: str
    ) -> list[float]:
        length = max(len(candidate), 1)
        cues = _extract_context_cues(path, before, after)
        preceding_words = _split_words(before)[:-5:-1]
        transitions = Counter(pairwise(map(_char_class, candidate)))
        return [
            length,
            sum(
                count / length * math.log2(length / count)
                for count in Counter(candidate).values()
            ),
            _count_dictionary_chars(candidate.lower(), dictionary) / length,
            *(transitions[pair] / length for pair in _TRANSITIONS),
            secret_proximity := _keyword_proximity(preceding_words, SECRET_WORDS),
            secret_proximity - _keyword_proximity(preceding_words, HARMLESS_WORDS),
            _count_dictionary_chars(candidate.lower(), builtin_words) / length,
            float(bool(_REFERENCE.fullmatch(candidate))),
            *(float(cue in cues) for cue in known_cues),
        ]

    def kernel(findings: pa.Array) -> pa.Array:
        return pa.array(
            [extract_features(**finding) for finding in findings.to_pylist()],
            pa.list_(pa.float64()),
        )

    finding = struct(
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in _FINDING_COLUMNS
        )
    )
    return array_to_vector(
        arrow_udf(kernel, "array<double>").asNondeterministic()(finding)
    )


def _char_class(char: str) -> str:
    return (
        "a"
        if char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else "."
    )


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _extract_context_cues(path: str, before: str, after: str) -> set[str]:
    """Extract a candidate's path words, adjacent words, preceding delimiter, next character and URL marker."""
    cues = {
        "path": _split_words(path),
        "before": _split_words(before)[-2:],
        "after": _split_words(after)[:1],
    }
    cues |= {
        "joint": [_JOINT.search(before)[0][-3:]],
        "next": [after[:1] or "\n"],
        "url": _IN_URL.findall(before),
    }
    return {f"{source}:{token}" for source, tokens in cues.items() for token in tokens}


def _keyword_proximity(preceding_words: list[str], keywords: frozenset[str]) -> float:
    """Return 1 / distance to the closest keyword in ``preceding_words`` (nearest first), or 0 if there is none."""
    return next(
        (
            1 / distance
            for distance, word in enumerate(preceding_words, 1)
            if word in keywords
        ),
        0.0,
    )


def _count_dictionary_chars(text: str, dictionary: frozenset[str]) -> int:
    """Count the characters covered by dictionary words, using greedy longest match."""
    pos = covered = 0
    while pos < len(text):
        word = next(
            (
                text[pos : pos + length]
                for length in _WORD_LENGTHS
                if text[pos : pos + length] in dictionary
            ),
            "",
        )
        pos, covered = pos + max(len(word), 1), covered + len(word)
    return covered
