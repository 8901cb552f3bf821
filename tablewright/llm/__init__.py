"""Operators that turn a web-scale corpus into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need NumPy, PyArrow and the other third-party packages, but not Tablewright itself.
"""

import sys

from pyspark import cloudpickle

from tablewright.llm.jaccard import drop_near_duplicates, jaccard_join
from tablewright.llm.language import fit_languages
from tablewright.llm.license_texts import Template
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.mixing import mix, plan_mix, word_count
from tablewright.llm.neighbours import build_index
from tablewright.llm.packing import assemble, cut_into_pieces, pack
from tablewright.llm.repeats import find_repeats, remove_repeats
from tablewright.llm.spotsigs import (
    SpotRules,
    compare_texts,
    fingerprint,
    likeness,
    match_fingerprints,
)
from tablewright.llm.toxicity import fit_toxicity
from tablewright.llm.warc import index_records, read_warc, write_warc

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "SpotRules",
    "Template",
    "assemble",
    "build_index",
    "compare_texts",
    "cut_into_pieces",
    "drop_near_duplicates",
    "find_repeats",
    "fingerprint",
    "fit_languages",
    "fit_toxicity",
    "index_records",
    "jaccard_join",
    "likeness",
    "match_fingerprints",
    "mix",
    "pack",
    "plan_mix",
    "read_warc",
    "remove_repeats",
    "scan_licenses",
    "word_count",
    "write_warc",
]
