"""Default catalogue of short public licence texts and common licence notices."""

from collections.abc import Iterator
from itertools import product

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

# Maps each SPDX identifier to its full licence text and the optional titles that may precede it.
_FULL_TEXTS = {
    "MIT": (_MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (_ISC.format(condition=_ISC_CONDITION), ["ISC License"]),
    "0BSD": (_ISC.format(condition=""), ["BSD Zero Clause License"]),
    "BSD-2-Clause": (_BSD.format(third_clause=""), ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        ["BSD 3-Clause License"],
    ),
}

# Maps each SPDX identifier to the aliases that a one-sentence notice may use in its place.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
}
_NOTICE_OPENINGS = [
    f"{subject} {verb} under {article}"
    for subject in ("", "This work is", "This project is")
    for verb in ("licensed", "released", "distributed")
    for article in ("", "the")
]

# The paragraphs that identify each licence in its officially recommended source file header.
_APACHE_TERMS = """under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_FOUNDATION = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements. See the NOTICE file distributed with this work for additional
information regarding copyright ownership. The ASF licenses this file to you"""
_APACHE_URL = "http://www.apache.org/licenses/LICENSE-2.0"
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""
_GNU_LICENSES = [
    ("GPL", "General", "2"),
    ("GPL", "General", "3"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3"),
    ("AGPL", "Affero General", "3"),
]


def _headers() -> Iterator[tuple[str, str]]:
    for prefix, url in product(["Licensed", _APACHE_FOUNDATION], ["", _APACHE_URL]):
        yield "Apache-2.0", f"{prefix} {_APACHE_TERMS} {url}"
    for (family, kind, version), work in product(
        _GNU_LICENSES, ["program", "library", "file"]
    ):
        header = _GNU_HEADER.format(work=work, kind=kind, version=version)
        yield f"{family}-{float(version)}-or-later", header
    yield "MPL-2.0", _MOZILLA_HEADER


def default_catalogue() -> list[tuple[str, str]]:
    """Return `(license_id, text)` for every built-in licence text and notice."""
    entries = [("LicenseRef-All-Rights-Reserved", "All rights reserved."), *_headers()]
    for license_id, (body, titles) in _FULL_TEXTS.items():
        entries += [(license_id, title + body) for title in ["", *titles]]
    for license_id, aliases in _NAMES.items():
        entries.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        entries += [
            (license_id, f"{prefix} {name}.")
            for prefix in _NOTICE_OPENINGS
            for name in [license_id, *aliases]
        ]
    return entries
