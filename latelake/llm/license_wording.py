"""Wording of common licenses and of the notices that refer to them.

Templates are written as ``licenses`` explains. Short licenses stand here as a
whole, and the terms of long ones (Apache, GNU, Mozilla) in the folder
``license_texts``. Besides, licenses are known by their titles and by the notices that
they ask authors to use; Creative Commons licenses only by these.
"""

from __future__ import annotations

import re
from importlib import resources

_BULLET = "<<var;most=1>>"
_OWNERS = "<<var;most=20>>"

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
{_OWNERS} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_OWNERS} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_OWNERS} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: {_BULLET} Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_NAMES = f"""{_BULLET} Neither the name of {_OWNERS} may be used to endorse or promote products derived from this software
without specific prior written permission."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_OWNERS} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
{_OWNERS} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _quoted(label: str, wording: str) -> tuple[tuple[str, str], ...]:
    """The wording with straight quotation marks and with curly ones, which count as parts of words."""
    return (label, wording), (label, re.sub('"([^"]*)"', "“\\1”", wording).replace("'", "’"))


def _terms(license: str) -> tuple[tuple[str, str], ...]:
    """The whole terms of a long license; numbers of sections may be absent."""
    text = (resources.files("latelake.llm") / "license_texts" / f"{license}.txt").read_text(encoding="utf-8")
    return _quoted(f"{license}-text", re.sub(r"(?m)^(\s*)(\d+(?:\.\d+)*\.)(?=\s)", r"\1<<beginOptional>>\2<<endOptional>>", text))


def _gnu(label: str, kind: str, version: str) -> tuple[tuple[str, str], ...]:
    """A GNU license by name and version, in either order, and by its notice."""
    name = f"<<beginOptional>>GNU <<endOptional>>{kind}General Public License"
    later = "<<beginOptional>> or <<var;most=1>> later version<<endOptional>>"
    return (
        (label, f"{name}<<beginOptional>>, version<<endOptional>> {version}{later}"),
        (label, f"{name}<<beginOptional>>, <<endOptional>>v{version}{later}"),
        (label, f"{name} as published by the Free Software Foundation<<beginOptional>>, Inc.<<endOptional>>"
                f"<<beginOptional>>; either<<endOptional>> version {version}<<beginOptional>> of the License<<endOptional>>"
                "<<beginOptional>>, or (at your option) any later version<<endOptional>>"),
        (label, f"version {version}<<beginOptional>> of the License<<endOptional>><<beginOptional>>, or (at your option) any later version,"
                f"<<endOptional>> of the {name}"),
    )


def _creative_commons(short: str, long: str) -> tuple[tuple[str, str], ...]:
    """A Creative Commons license of version 4.0 by its short and its long name and its address."""
    label = f"cc-{short.lower()}-4.0"
    return (
        (label, f"under <<beginOptional>>a <<endOptional>><<beginOptional>>Creative Commons <<endOptional>>CC {short} 4.0"),
        (label, f"CC {short} 4.0"),
        (label, f"Creative Commons {long}<<beginOptional>> International<<endOptional>><<beginOptional>> Public<<endOptional>>"
                "<<beginOptional>> License<<endOptional>><<beginOptional>>, version<<endOptional>> 4.0"),
        (label, f"creativecommons.org/licenses/{short}/4.0"),
    )


#: What follows "SPDX-License-Identifier:" in source files.
_IDENTIFIERS = {"MIT": "mit-notice", "ISC": "isc", "BSD-2-Clause": "bsd-2-clause", "BSD-3-Clause": "bsd-3-clause", "Apache-2.0": "apache-2.0",
                "MPL-2.0": "mpl-2.0", "GPL-2.0": "gpl-2.0", "GPL-3.0": "gpl-3.0", "LGPL-2.1": "lgpl-2.1", "LGPL-3.0": "lgpl-3.0", "AGPL-3.0": "agpl-3.0"}

#: Label and wording. Several wordings may have the same label.
NOTICES = (
    ("mit-notice", "Released under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("mit-notice", "Licensed under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    *_quoted("mit-text", _MIT),
    *_quoted("isc", _ISC),
    *_quoted("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    *_quoted("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    *(part for license in ("apache-2.0", "mpl-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1") for part in _terms(license)),
    ("apache-2.0", "Licensed under the Apache License<<beginOptional>>, Version<<endOptional>> 2.0"),
    ("apache-2.0", "Apache License<<beginOptional>>, Version<<endOptional>> 2.0"),
    ("mpl-2.0", "Mozilla Public License<<beginOptional>>, version<<endOptional>><<beginOptional>>, v.<<endOptional>> 2.0"),
    *_gnu("gpl-3.0", "", "3"),
    *_gnu("gpl-2.0", "", "2"),
    *_gnu("lgpl-3.0", "Lesser ", "3"),
    *_gnu("lgpl-2.1", "Lesser ", "2.1"),
    *_gnu("lgpl-2.0", "Library ", "2"),
    *_gnu("agpl-3.0", "Affero ", "3"),
    *(part for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                               ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                               ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for part in _creative_commons(short, long)),
    *((label, f"SPDX-License-Identifier: {name}") for name, label in _IDENTIFIERS.items()),
)
