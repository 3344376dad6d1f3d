"""The licences known without further input: full texts, and the notices that point to them.

``license_texts`` holds one file per SPDX identifier, whose first paragraph is
the licence's title.  Texts circulate in a few wordings, all of which are listed.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

#: How notices name each licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache 2.0", "Apache License, Version 2.0 (the \"License\")"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"], "0BSD": ["BSD Zero Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0",
                "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0"],
}
_GNU = {"GPL": ("General", ["1.0", "2.0", "3.0"]), "LGPL": ("Lesser General", ["2.1", "3.0"]),
        "AGPL": ("Affero General", ["3.0"])}
for _short, (_kind, _versions) in _GNU.items():
    for _version in _versions:
        _said = {_version, _version.removesuffix(".0")}
        NAMES[f"{_short}-{_version}-only"] = [
            name for v in sorted(_said) for name in (f"GNU {_kind} Public License, version {v}", f"{_short} {v}",
                                                     f"GNU {_kind} Public License v{v}", f"{_short}v{v}")]
_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
          "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
          "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _short, _terms in _TERMS.items():
    for _version, _region in (("3.0", "Unported"), ("4.0", "International")):
        NAMES[f"CC-{_short}-{_version}"] = [
            f"CC {_short} {_version}", f"Creative Commons {_terms} {_version} {_region} License",
            f"Creative Commons {_terms} {_version} License", f"Creative Commons {_terms} {_version}"]

_OPENINGS = [f"{subject}{verb} under " for verb in ("licensed", "released", "distributed") for subject in (
    "", *(f"This {thing} is " for thing in ("project", "software", "work", "library", "program", "file")))]
_ENDINGS = [f" - see the {file} file for details" for file in (
    "LICENSE", "[LICENSE](LICENSE)", "LICENSE.md", "[LICENSE.md](LICENSE.md)", "[LICENSE](LICENSE.md)")]

# Wordings in which the same licence is given: the first of each group is the stored one.
_WORDINGS = [
    [("COPYRIGHT HOLDERS AND CONTRIBUTORS", "COPYRIGHT HOLDER OR CONTRIBUTORS"),
     ("COPYRIGHT HOLDERS AND CONTRIBUTORS", "COPYRIGHT OWNER OR CONTRIBUTORS"),
     ("REGENTS AND CONTRIBUTORS", "REGENTS OR CONTRIBUTORS"), ("AUTHOR AND CONTRIBUTORS", "AUTHOR OR CONTRIBUTORS"),
     ("AUTHOR", "AUTHOR")],
    [("modify, and/or distribute",), ("modify, and distribute",)],
]
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA")
_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
              "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA", ""]
_END = "END OF TERMS AND CONDITIONS"


def _phrase(words: str) -> str:
    """Pattern of ``words`` over any line breaks."""
    return r"\s+".join(map(re.escape, words.split()))


def wordings(text: str) -> list[str]:
    """``text``, whose first paragraph is its title, in every wording: also untitled and without its appendix."""
    found = [text]
    for stored, *others in _WORDINGS:
        if all(re.search(_phrase(words), text) for words in stored):
            for other in others:
                changed = text
                for old, new in zip(stored, other):
                    changed = re.sub(_phrase(old), new, changed)
                found.append(changed)
    if _ADDRESS.search(text):
        found += [_ADDRESS.sub(address, text) for address in _ADDRESSES]
    if len(text) < 3_000:  # the few conditions of short licences have numbers or bullets
        found += [re.sub(r"(?m)^\s*\d\. ", "", t) for t in found]
    found += [t[:t.index(_END) + len(_END)] for t in found if _END in t]
    found += [t.removesuffix(_END) for t in found if t.endswith(_END)]
    return found + [t.partition("\n\n")[2] for t in found]


def license_texts() -> dict[str, str]:
    """The full texts by SPDX identifier."""
    stored = files("ledgerlens.llm").joinpath("license_texts").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in stored if f.name.endswith(".txt")}


def _gnu_notices():
    """The notices that the GNU licences recommend for source files."""
    for (short, (kind, versions)), thing in product(_GNU.items(), ("program", "library", "software", "file")):
        for version in versions:
            start = (f"This {thing} is free software; you can redistribute it and/or modify it under the terms of the "
                     f"GNU {kind} Public License")
            by = "as published by the Free Software Foundation"
            for said in {version, version.removesuffix(".0")}:
                for later in ("or (at your option) any later version", "or any later version"):
                    yield f"{short}-{version}-or-later", f"{start} {by}; either version {said} of the License, {later}."
                yield f"{short}-{version}-only", f"{start} {by}; version {said} of the License."
                yield f"{short}-{version}-only", f"{start} version {said} {by}."


def license_notices() -> list[tuple[str, str]]:
    """``(SPDX identifier, notice)``: sentences and short paragraphs that put a work under a licence."""
    notices = []
    for license, names in NAMES.items():
        for name in names:
            notices += [(license, f"{opening}{article}{name}") for opening in _OPENINGS
                        for article in ("", "the ", *(["a "] if license.startswith("CC") else []))]
            notices += [(license, f"This project is licensed under the {name}{ending}") for ending in _ENDINGS]
    notices += _gnu_notices()
    identifiers = {*NAMES, *license_texts(), *(license for license, _ in notices)}
    notices += [(license, f"SPDX-License-Identifier: {license}") for license in sorted(identifiers)]
    notices += [(license, text.partition("\n\n")[0]) for license, text in license_texts().items()]
    return notices + [
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                       "in compliance with the License. You may obtain a copy of the License at"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                    "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
        ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or "
                    "copy at http://www.boost.org/LICENSE_1_0.txt)"),
        ("CC0-1.0", "CC0 1.0 Universal"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ]
