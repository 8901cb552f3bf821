"""Finding licence notices by conditional compression.

The text around cue words forms candidate blocks. A block is compressed once by itself and once with
each template as a raw Zstandard dictionary; the more bytes a template saves, the more of it the
block holds, wherever it lies. Compression cannot tell a "2" from a "3", and can overlook a short
notice altogether, so savings only rank the templates. Each one whose words the block has is then
compared word by word.
"""

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import cached_property
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import map_text_chunks
from tablewright.llm.license_texts import Template, standard_templates

# Every template has one of these, in any case, at least every few lines.
LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights\s+reserved|permission|redistribut|warrant|public\s+domain"
    r"|creative\s+commons|\bcc[\s-]by\b|\bcc0\b|advertising\s+materials"
)

# Words that change what a notice grants. As with numbers, no difference in them is tolerated.
SIGNIFICANT_WORDS = frozenset(
    "not no never neither nor only except without later lesser library affero "
    "nc nd sa noncommercial noderivatives sharealike commercial advertising".split()
)

# Spellings that mean the same, and words that mean nothing.
_SPELLINGS = {"licence": "license", "licenced": "licensed", "version": "", "v": ""}

# A dotted number or a word. The numbers that start the items of a list match outside the group.
_WORD = re.compile(
    r"^[^\w\n]{0,16}\d[.)](?=[ \t]+\w)|(\d+(?:\.\d+)*|[^\W\d_]+)", re.MULTILINE
)

# A template's place for a name, and how many words a name may have before they count as added.
_NAME = re.compile(r"\[\[.*?\]\]", re.DOTALL)
_MAX_NAME_WORDS = 20

_SEARCH_MARGIN = 300
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int64(),
        "missing": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
    }
)
_NOTICES_SCHEMA = (
    "array<struct<license: string, start: long, end: long, saved_bytes: long, "
    "missing: array<string>, added: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[Template] | None = None,
    *,
    cues: str = LICENSE_KEYWORD_PATTERN,
    tolerance: float = 0.1,
) -> DataFrame:
    """Find every licence notice in the whole ``text`` of every row, without a shuffle.

    A notice is confirmed if the words that it lacks or adds are at most ``tolerance`` of its
    template's, none of them is a number or decisive, and no "not" comes just before it. These
    columns are added, in place of any of the same names:

    * ``notices``: in text order, each with ``license``, ``start`` and ``end`` in code points,
      ``saved_bytes``, and the template's ``missing`` words and the text's ``added`` ones.
    * ``licenses``: their distinct identifiers, sorted.

    Null and empty texts have none. Repeated rows stay, each with its result. Words belong to one
    notice only. A wording that lies within a longer one yields to it; otherwise the template which
    saves more bytes wins, or the earlier one in a tie.
    """
    templates = tuple(standard_templates() if templates is None else templates)
    for template in templates:
        stretches = re.split(cues, template.text, flags=re.IGNORECASE)
        if len(stretches) < 2 or max(map(len, stretches)) > _SEARCH_MARGIN:
            raise ConfigError(
                f"a template of {template.license} has too few cues to be found"
            )
    notices = map_text_chunks(
        "text", _Scanner(templates, cues, tolerance).scan, _NOTICES_SCHEMA, 8 << 20
    )
    licenses = F.array_sort(F.array_distinct("notices.license"))
    return docs.withColumn("notices", notices).withColumn("licenses", licenses)


class _Wording(NamedTuple):
    """Which words of a block render a template, and how they differ from it."""

    first: int
    last: int
    missing: list[str]
    added: list[str]

    def lies_within(self, other: "_Wording") -> bool:
        is_shorter = self.last - self.first < other.last - other.first
        return is_shorter and other.first <= self.first and self.last <= other.last


class _Matcher:
    """One template, as a compression dictionary and as words."""

    def __init__(self, template: Template, tolerance: float):
        self.license = template.license
        self.unless = template.unless and re.compile(template.unless, re.IGNORECASE)
        parts = [_tokenize(part)[0] for part in _NAME.split(template.text)]
        self.words = list(chain.from_iterable(parts))
        self.name_places = list(accumulate(map(len, parts[:-1])))
        self.vocabulary = frozenset(self.words)
        self.allowed = int(tolerance * len(self.words))
        self.compressor = _compressor(" ".join(self.words).encode())

    def compressed_size(self, content: bytes) -> int:
        return len(self.compressor.compress(content))

    def may_be_among(self, words: Iterable[str]) -> bool:
        """Whether enough of the template's words occur, in any order. No notice fails this."""
        return len(self.vocabulary.difference(words)) <= self.allowed

    def is_ruled_out(self, text: str, end: int) -> bool:
        """Whether what follows a wording that ends there makes it another licence."""
        return bool(self.unless and self.unless.match(text, end))

    def wordings(self, words: list[str]) -> Iterator[_Wording]:
        """All stretches of words that are confirmed. They do not overlap."""
        words = words.copy()
        while wording := self.confirm(words):
            _mask_matched_words(words, wording)
            yield wording

    def confirm(self, words: list[str]) -> _Wording | None:
        """The first stretch of words that is the template but for harmless differences."""
        size = len(self.words) + _MAX_NAME_WORDS * len(self.name_places)
        allowed = self.allowed
        opening = set(self.words[: allowed + 1])
        for first in (place for place, word in enumerate(words) if word in opening):
            stretch = words[first : first + size + allowed]
            if not self.may_be_among(stretch):
                continue
            wording = self._align(stretch, first)
            # A stretch that starts too early can cut off the end of the notice.
            if wording.first > first:
                continue
            differences = wording.missing + wording.added
            decisive = any(
                word in SIGNIFICANT_WORDS or not word.isalpha() for word in differences
            )
            lead = 2 + len(wording.missing)
            denied = "not" in words[max(0, wording.first - lead) : wording.first]
            if len(differences) <= allowed and not decisive and not denied:
                return wording
        return None

    def _align(self, stretch: list[str], offset: int) -> _Wording:
        runs = SequenceMatcher(
            None, self.words, stretch, autojunk=False
        ).get_matching_blocks()
        ours = {run.a + step for run in runs for step in range(run.size)}
        theirs = {run.b + step for run in runs for step in range(run.size)}
        missing = [word for place, word in enumerate(self.words) if place not in ours]
        added = []
        for before, after in pairwise(runs[:-1]):
            between = stretch[before.b + before.size : after.b]
            at_name = any(
                before.a + before.size <= place <= after.a for place in self.name_places
            )
            if not (at_name and _may_be_name(between)):
                added += between
        return _Wording(offset + min(theirs), offset + max(theirs), missing, added)


class _Scanner:
    """Scans texts inside a task."""

    def __init__(self, templates: tuple[Template, ...], cues: str, tolerance: float):
        self.templates = templates
        self.cues = cues
        self.tolerance = tolerance
        # Blocks overlap by enough for the longest template, even if it is set as a comment.
        self.overlap = 2 * max(
            (len(template.text) for template in templates), default=1
        )

    @cached_property
    def matchers(self) -> list[_Matcher]:
        return [_Matcher(template, self.tolerance) for template in self.templates]

    @cached_property
    def plain(self) -> zstandard.ZstdCompressor:
        return _compressor()

    def scan(self, texts: pa.Array) -> pa.Array:
        found = [[] for _ in range(len(texts))]
        has_cue = pc.match_substring_regex(texts, self.cues, ignore_case=True)
        for row in np.flatnonzero(has_cue.to_numpy(zero_copy_only=False)):
            text = texts[row].as_py()
            notices = [
                one for span in self._blocks(text) for one in self._notices(text, *span)
            ]
            # Overlapping blocks see a notice twice, or see only a part of it.
            for notice in sorted(notices, key=lambda one: (one["start"], -one["end"])):
                if not found[row] or notice["start"] >= found[row][-1]["end"]:
                    found[row].append(notice)
        return pa.array(found, pa.list_(_NOTICE_ARROW_TYPE))

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """The surroundings of all cues, cut into overlapping blocks of bounded size."""
        regions = []
        for cue in re.finditer(self.cues, text, re.IGNORECASE):
            if regions and cue.start() - _SEARCH_MARGIN <= regions[-1][1]:
                regions[-1][1] = cue.end() + _SEARCH_MARGIN
            else:
                regions.append(
                    [max(0, cue.start() - _SEARCH_MARGIN), cue.end() + _SEARCH_MARGIN]
                )
        for start, end in regions:
            for first in range(start, max(start + 1, end - self.overlap), self.overlap):
                yield first, min(first + 2 * self.overlap, end)

    def _notices(self, text: str, start: int, end: int) -> Iterator[dict]:
        words, spans = _tokenize(text[start:end])
        if end < len(text):
            del words[-1:]
        content = " ".join(words).encode()
        alone = len(self.plain.compress(content))
        present = set(words)
        confirmed = {
            matcher: wordings
            for matcher in self.matchers
            if matcher.may_be_among(present)
            and (wordings := list(matcher.wordings(words)))
        }
        rivals = [wording for wordings in confirmed.values() for wording in wordings]
        savings = [
            (alone - matcher.compressed_size(content), matcher) for matcher in confirmed
        ]
        for saved, matcher in sorted(savings, key=lambda entry: -entry[0]):
            for wording in (
                matcher.wordings(words) if "" in words else confirmed[matcher]
            ):
                first, last, missing, added = wording
                is_part = any(map(wording.lies_within, rivals))
                if is_part or matcher.is_ruled_out(text, start + spans[last][1]):
                    continue
                _mask_matched_words(words, wording)
                rivals = [
                    rival
                    for rival in rivals
                    if all(words[rival.first : rival.last + 1])
                ]
                yield {
                    "license": matcher.license,
                    "start": start + spans[first][0],
                    "end": start + spans[last][1],
                    "saved_bytes": saved,
                    "missing": missing,
                    "added": added,
                }


def _may_be_name(words: list[str]) -> bool:
    return (
        len(words) <= _MAX_NAME_WORDS
        and all(words)
        and SIGNIFICANT_WORDS.isdisjoint(words)
    )


def _mask_matched_words(words: list[str], wording: _Wording) -> None:
    """Blank out the words of a notice, so that no other one can use them."""
    words[wording.first : wording.last + 1] = [""] * (wording.last + 1 - wording.first)


def _tokenize(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Words in a standard spelling, and where each lies. Layout and punctuation do not count."""
    words, spans = [], []
    for match in _WORD.finditer(text):
        word = (match[1] or "").lower().removesuffix(".0")
        if word := _SPELLINGS.get(word, word):
            words.append(word)
            spans.append(match.span())
    return words, spans


def _compressor(dictionary: bytes = b"") -> zstandard.ZstdCompressor:
    """A compressor that stores unmatched bytes as they are, so a saving counts matched ones."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        window_log=16,
        hash_log=14,
        min_match=4,
    )
    content = zstandard.ZstdCompressionDict(
        b" " * 8 + dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)
