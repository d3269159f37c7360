"""Wording of common licenses: short phrases, notices and whole license texts."""

from __future__ import annotations

from itertools import product

#: Short phrases that name a license; only verbatim occurrences count.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Words that tell similar licenses apart: a notice without them is another one.
TELLING = {"1", "2", "3", "v2", "v3", "lesser", "affero", "noncommercial", "commercial", "noderivatives",
           "noderivs", "derivatives", "derivs", "sharealike", "alike", "nc", "nd", "sa", "endorse"}

_BSD_START = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:"""

_BSD_CLAUSES = """Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""

_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_END = """This software is provided by the copyright holders and contributors "as is" and any express
or implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or contributors
be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including,
but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or
business interruption) however caused and on any theory of liability, whether in contract, strict
liability, or tort (including negligence or otherwise) arising in any way out of the use of this
software, even if advised of the possibility of such damage."""

_MIT_START = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files"""

_MIT_END = """(the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. The Software is provided "as is", without warranty of any kind,
express or implied, including but not limited to the warranties of merchantability, fitness for a
particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for
any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from,
out of or in connection with the Software or the use or other dealings in the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness."""


def gnu_notices() -> list[tuple[str, str]]:
    """Names of the GNU licenses and their program notice, with and without a version."""
    notices = []
    for label, kind, versions in [("gpl", "", "23"), ("lgpl", "lesser ", "23"), ("agpl", "affero ", "3")]:
        name = f"GNU {kind}General Public License"
        notices.append((label, name))
        for version in versions:
            notices += [(f"{label}-{version}", f"{name} {wording}") for wording in (
                f"version {version}", f"v{version}",
                f"as published by the Free Software Foundation, either version {version} of the License")]
    return notices


def creative_commons_notices() -> list[tuple[str, str]]:
    """Names of the six Creative Commons licenses in their usual spellings, and their codes."""
    spellings = {"nc": ["NonCommercial", "Non-Commercial"], "sa": ["ShareAlike", "Share Alike"],
                 "nd": ["NoDerivatives", "No Derivatives", "NoDerivs", "No Derivs"]}
    notices = [("cc-by", "CC BY 3.0"), ("cc-by", "CC BY 4.0")]
    for parts in [[], ["nc"], ["sa"], ["nd"], ["nc", "sa"], ["nc", "nd"]]:
        label = "-".join(["cc-by", *parts])
        notices += [(label, " ".join(["Creative Commons Attribution", *words]))
                    for words in product(*(spellings[part] for part in parts))]
        if parts:
            notices.append((label, " ".join(["CC BY", *parts])))
    return notices


#: Notices and license texts that may be quoted with small changes, by label.
NOTICES = [
    ("mit", f"{_MIT_START} {_MIT_END}"),
    ("mit", _MIT_START),
    ("isc", _ISC),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy "
                 "of the License at"),
    ("bsd", _BSD_START),
    ("bsd-2-clause", " ".join([_BSD_START, _BSD_CLAUSES, _BSD_END])),
    ("bsd-3-clause", " ".join([_BSD_START, _BSD_CLAUSES, _BSD_NAMES, _BSD_END])),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *gnu_notices(),
    *creative_commons_notices(),
]
