"""Build training examples for the PII tagger from user-provided labels or by weakly labelling a corpus."""

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.pii_patterns import luhn_sum, find_pattern_spans
from tillhouse.llm.tagger import Example, Span
from tillhouse.llm.training import bounded_sample, hash_to_unit_interval

PASSAGE_LENGTH = 300
PLAIN_PROSE = "If you have any questions about this order, please write to us at the Help Desk, or call. THANK YOU!"

# Each of these template placeholders is replaced with one random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "%": string.hexdigits[:16],
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Synthetic PII templates by kind. `{w}` is a word, `{b}` is 0-255, and text before `|` is unlabelled context.
VALUE_TEMPLATES = {
    "email": [
        "{w}@{w}.com",
        "{w}.{w}@{w}.org",
        "{w}_##@{w}#.{w}.net",
        "{w} [at] {w} [dot] com",
        "{w}(at){w}.org",
    ],
    "ip": [
        "{b}.{b}.{b}.{b}",
        "{b}.{b}.{b}.{b}",
        "2001:%%%:%%%%::%%%%:%%%",
        "%%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%:%%%%",
    ],
    "card": [
        "4##############",
        "5### #### #### ###",
        "4###-####-####-###",
        "37## ###### ####",
    ],
    "phone": [
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ],
    "national_id": ["###-##-####", "SSN |###-##-####"],
    "secret": [
        "AKIA" + "^" * 16,
        "password=|" + "%" * 18,
        "password: |" + "*" * 10 + "##",
        'token = "|' + "%" * 40 + '"',
        "api_key=|" + "*" * 30 + "#",
    ],
}
# Templates for negative examples: numbers and codes that are not PII.
NON_PII_TEMPLATES = [
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "#.#",
    "version #.#.#",
    "#,###,###",
    "$###.##",
    "20##-0#-1#",
    "##:##",
    "1#/0#/20##",
    "pp. ##-##",
    "(20##)",
    "#.######",
    "{w}#",
    '{w} = "{w}"',
    "{w}=##",
    "https://{w}.org/{w}/###",
    "@{w}",
    "{w}-{w}",
    "CC BY-NC #.#",
]
_CREDENTIAL = re.compile(
    r"AKIA[0-9A-Z]{16}|(?i:password|secret|token|key) ?[=:] ?[\"']?(\w{8,})"
)


def sample_examples(
    labelled_docs: DataFrame, max_examples: int = 4000, max_length: int = 2000
) -> list[Example]:
    """Sample up to `max_examples` rows of `text` and `spans` (`kind`, `start`, `end`), truncating text to `max_length`.

    Null text is treated as empty. Null or incomplete spans are dropped.
    """
    spans = F.filter(
        "spans",
        lambda span: (span.start < max_length)
        & span.kind.isNotNull()
        & span["end"].isNotNull(),
    )
    sample = bounded_sample(
        labelled_docs.select(F.left("text", F.lit(max_length)).alias("text"), spans),
        max_examples,
        "text",
    )
    return [
        Example(
            text or "", [Span(span.kind, span.start, span.end) for span in spans or ()]
        )
        for text, spans in sample.collect()
    ]


def generate_weak_examples(
    docs: DataFrame, size: int = 3000, key_col: str = "doc_id", text_col: str = "text"
) -> list[Example]:
    """Generate `size` weakly labelled examples from up to `size` unlabelled documents, one short passage per document.

    Pattern matches in each passage are labelled. Synthetic PII values of each kind are then injected
    and labelled, along with non-PII values that are left unlabelled as negatives.
    """
    start = (
        hash_to_unit_interval(text_col)
        * F.greatest(F.length(text_col) - PASSAGE_LENGTH, F.lit(0))
    ).cast("int") + 1
    passages = docs.select(
        F.col(key_col).alias("id"),
        F.substring(text_col, start, PASSAGE_LENGTH).alias("passage"),
    )
    sample = sorted(
        row.passage
        for row in bounded_sample(passages, size, "id").collect()
        if row.passage
    )
    return inject_synthetic_values(
        [*sample, *[PLAIN_PROSE] * (1 + len(sample) // 20)], size, Random(0)
    )


def inject_synthetic_values(
    passages: list[str], size: int, rng: Random
) -> list[Example]:
    """Build `size` examples, each by injecting two synthetic PII values and two non-PII values into a passage."""
    examples = []
    for i in range(size):
        passage = passages[i % len(passages)]
        secret_spans = [
            Span("secret", *match.span(match.lastindex or 0))
            for match in _CREDENTIAL.finditer(passage)
        ]
        example = Example(passage, find_pattern_spans(passage) + secret_spans)
        words = re.findall("[a-z]{3,9}", passage + PLAIN_PROSE)
        for kind in [*rng.choices(list(VALUE_TEMPLATES), k=2), None, None]:
            example = _insert_example(
                example, _generate_synthetic_example(kind, words, rng), rng
            )
        examples.append(example)
    return examples


def _generate_synthetic_example(
    kind: str | None, words: list[str], rng: Random
) -> Example:
    def fill_placeholder(match: re.Match) -> str:
        return str(rng.choice({**ALPHABETS, "{w}": words, "{b}": range(256)}[match[0]]))

    template = rng.choice(VALUE_TEMPLATES[kind] if kind else NON_PII_TEMPLATES)
    context, _, value = re.sub(
        r"\{[wb]\}|[#%^*]", fill_placeholder, template
    ).rpartition("|")
    if kind == "card":
        value += str(-luhn_sum(re.sub("[ -]", "", value) + "0") % 10)
    return Example(
        context + value,
        [Span(kind, len(context), len(context + value.rstrip('"')))] if kind else [],
    )


def _insert_example(target: Example, snippet: Example, rng: Random) -> Example:
    """Insert `snippet` into `target` at a random word boundary outside any labelled span."""
    boundaries = [match.end() for match in re.finditer(r"^|\s", target.text)]
    insert_pos = rng.choice(
        [
            pos
            for pos in boundaries
            if not any(start < pos < end for _, start, end in target.spans)
        ]
    )

    def shift_span(span: Span, offset: int) -> Span:
        return Span(span.kind, span.start + offset, span.end + offset)

    spans = [
        shift_span(span, len(snippet.text) + 1 if span.start >= insert_pos else 0)
        for span in target.spans
    ]
    return Example(
        f"{target.text[:insert_pos]}{snippet.text} {target.text[insert_pos:]}",
        spans + [shift_span(span, insert_pos) for span in snippet.spans],
    )
