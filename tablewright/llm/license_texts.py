"""Standard notice templates for common licences, labelled by SPDX identifier."""

from collections.abc import Iterator
from itertools import starmap
from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice template. A licence can have several.

    Text in ``[[double brackets]]`` is a placeholder for any name. A match is rejected if the text
    immediately after it matches the case-insensitive regular expression ``unless``.
    """

    license: str
    text: str
    unless: str | None = None


MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by [[the copyright holder]].
"""

BSD_NO_ENDORSEMENT = """
{number}. Neither the name of [[the copyright holder]] nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission.
"""

BSD_NO_AUTHOR_ENDORSEMENT = """
{number}. The name of [[the author]] may not be used to endorse or promote products derived from
this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED [[BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS]] "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO
"""

# Negative lookahead for the start of a disclaimer or another licence grant.
_NO_SECTION_BOUNDARY = (
    r"(?!\bas\W+is\b|warrant|redistribution\W+and\W+use|permission\W+(?:is|to\W+use))"
)
_OBLIGATION_PATTERN = rf"(?:{_NO_SECTION_BOUNDARY}[^.]){{0,400}}?\b(?:must|shall|may\W+not|neither|endorse|advertising)\b"

# Matches an extra clause after a list of conditions: another list item, a sentence imposing an
# obligation, or other text before the disclaimer. A dual-licensing offer is not a condition.
EXTRA_CLAUSE_PATTERN = (
    r"\W*+(?!alternatively|th(?:is|e)\W+software\W+is\W+provided)"
    rf"(?:(?:[3-9c-e]|iii|iv|v)[.)]\s|{_OBLIGATION_PATTERN}|(?:{_NO_SECTION_BOUNDARY}[\s\S]){{1,2000}}?"
    rf"(?:\s[3-9][.)]\s{_OBLIGATION_PATTERN}|this\W+software\W+is\W+provided))"
)

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
"""

GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

UNLICENSE = """
This is free and unencumbered software released into the public domain.
"""

# Opening lines of long licences. The date or first words distinguish the full text from a mention.
OPENINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0\n1. Definitions",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}

# Licences detected only by their SPDX tag.
TAG_ONLY = ["MIT-0", "0BSD", "Zlib", "EPL-1.0", "EPL-2.0", "MPL-1.1"]

# Licence names used in short notices such as "licensed under ...".
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "BSD-4-Clause": ["the BSD 4-Clause License", "the 4-Clause BSD License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "the CC0 1.0 License"],
}

# Full names and versions of the GNU licences.
GNU = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}

# Abbreviations, full names and versions of the Creative Commons licences.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ["3.0", "4.0"]


def standard_templates() -> Iterator[Template]:
    """Yield the prose templates for common licences, then an SPDX tag template for each licence."""
    prose = list(_prose_templates())
    gnu_ids = (name for name, opening in OPENINGS.items() if opening.startswith("GNU"))
    variants = (
        f"{name}-{suffix}" for name in gnu_ids for suffix in ("only", "or-later")
    )
    identifiers = dict.fromkeys(
        [*(template.license for template in prose), *variants, *TAG_ONLY]
    )
    yield from prose
    yield from (
        Template(name, f"SPDX-License-Identifier: {name}") for name in identifiers
    )


def _prose_templates() -> Iterator[Template]:
    """Yield templates for short licences, headers and openings of long ones, and short notices."""
    yield Template("MIT", MIT)
    yield Template("ISC", ISC)
    for identifier, conditions in _bsd_conditions():
        yield Template(identifier, conditions + BSD_DISCLAIMER)
        yield Template(identifier, conditions, unless=EXTRA_CLAUSE_PATTERN)
    yield Template("Apache-2.0", APACHE_HEADER)
    yield Template("MPL-2.0", MOZILLA_HEADER)
    yield Template("Unlicense", UNLICENSE)
    yield Template("LicenseRef-All-Rights-Reserved", "All rights reserved.")
    yield from starmap(Template, OPENINGS.items())
    for identifier, names in NAMES.items():
        yield from (Template(identifier, f"under {name}") for name in names)
    for abbrev, (name, versions) in GNU.items():
        for version in versions:
            identifier = f"{abbrev}-{version}"
            yield Template(
                f"{identifier}-or-later", GNU_HEADER.format(name=name, version=version)
            )
            yield Template(identifier, f"under the {name}, version {version}")
    for abbrev, name in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            yield Template(f"CC-{abbrev}-{version}", f"under CC {abbrev} {version}")
            yield Template(
                f"CC-{abbrev}-{version}", f"Creative Commons {name} {version}"
            )


def _bsd_conditions() -> Iterator[tuple[str, str]]:
    yield "BSD-2-Clause", BSD_CONDITIONS
    for clause in (BSD_NO_ENDORSEMENT, BSD_NO_AUTHOR_ENDORSEMENT):
        yield "BSD-3-Clause", BSD_CONDITIONS + clause.format(number=3)
        yield "BSD-4-Clause", BSD_CONDITIONS + BSD_ADVERTISING + clause.format(number=4)
