"""Texts of common licences and of the notices that stand for them.

The long texts are files in the folder ``licenses``, named after the licence.
"""

from __future__ import annotations

import re
from importlib.resources import files

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_SOURCE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

"""

_ZERO_BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

"""

# What a short text may be headed by.
_HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "BSD License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "The BSD 3-Clause License",
        'BSD 3-Clause "New" or "Revised" License',
        "New BSD License",
        "BSD License",
    ],
    "Unlicense": ["The Unlicense", "Unlicense"],
}

# How many paragraphs at the top of a long text are its heading.
_LONG_TEXTS = {
    "Apache-2.0": 1,
    "CC-BY-SA-4.0": 1,
    "CC0-1.0": 2,
    "GPL-1.0": 1,
    "GPL-2.0": 1,
    "GPL-3.0": 1,
    "LGPL-2.0": 1,
    "LGPL-2.1": 1,
    "LGPL-3.0": 1,
    "MPL-1.1": 1,
    "MPL-2.0": 1,
    "Unlicense": 0,
}
_END = "END OF TERMS AND CONDITIONS"
# Postal addresses that copies of one text were published with.
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA")
_OLD_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"


def _short(name: str, text: str) -> list[tuple[str, str]]:
    """A short text with each heading and with none, its conditions numbered or not."""
    texts = [text, re.sub(r"(?m)^\d\. ", "* ", text)]
    texts += [t.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR") for t in texts]
    return [(name, top + t) for t in dict.fromkeys(texts) for top in ["", *[f"{h}\n\n" for h in _HEADINGS[name]]]]


def _long(name: str, heading: int) -> list[tuple[str, str]]:
    """A long text with and without its heading and the advice on how to apply it, as copies of it differ."""
    text = files(__package__).joinpath("licenses", f"{name}.txt").read_text("utf-8").strip()
    texts = [text, re.split(r"\n\s*\n", text, maxsplit=heading)[-1] if heading else text]
    if _END in text:
        texts += [t[: t.index(_END)] + end for t in texts for end in ("", _END)]
    texts += [_ADDRESS.sub(_OLD_ADDRESS, t) for t in texts]
    texts += [t.replace("https://", "http://") for t in texts] + [t.replace("http://", "https://") for t in texts]
    return [(name, t) for t in dict.fromkeys(texts)]


# Name and text; the short ones at the end are notices, found as whole lines of other texts.
LICENSES = [
    *_short("MIT", _MIT),
    *_short("ISC", _ISC + _AS_IS),
    *_short("0BSD", _ZERO_BSD + _AS_IS),
    *_short("BSD-2-Clause", _BSD_SOURCE + _BSD_WARRANTY),
    *_short("BSD-3-Clause", _BSD_SOURCE + _BSD_NAMES + _BSD_WARRANTY),
    *[variant for name, heading in _LONG_TEXTS.items() for variant in _long(name, heading)],
    *[("Unlicense", f"{top}\n\n{text}") for _, text in _long("Unlicense", 0) for top in _HEADINGS["Unlicense"]],
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
