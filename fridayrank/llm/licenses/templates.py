"""Templates used by the license scanner, labelled by SPDX identifier.

Includes the officially published notices and short license texts, with and without their
disclaimers, as well as common one-line license declarations.
"""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_MIT_NO_ATTRIBUTION = _MIT.partition(", subject to")[0] + "."
_ZERO_CLAUSE_BSD = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted
"""
_ISC = f"""{_ZERO_CLAUSE_BSD}
provided that the above copyright notice and this permission notice appear in all copies.
"""
_TWO_CLAUSE_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_THREE_CLAUSE_BSD = f"""{_TWO_CLAUSE_BSD}
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""
_GNU_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_UNLICENSE_DEDICATION = """
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.
""" + _MIT_DISCLAIMER.replace(" OR COPYRIGHT HOLDERS", "")
_GNU_DISCLAIMER = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.
"""

# Maps each license to its grant clause and the remainder of its text or notice.
_FULL_LICENSE_TEXTS = {
    "MIT": (_MIT, _MIT_DISCLAIMER),
    "MIT-0": (_MIT_NO_ATTRIBUTION, _MIT_DISCLAIMER),
    "0BSD": (_ZERO_CLAUSE_BSD, _ISC_DISCLAIMER),
    "ISC": (_ISC, _ISC_DISCLAIMER),
    "BSD-2-Clause": (_TWO_CLAUSE_BSD, _BSD_DISCLAIMER),
    "BSD-3-Clause": (_THREE_CLAUSE_BSD, _BSD_DISCLAIMER),
    "Apache-2.0": (_APACHE, _APACHE_DISCLAIMER),
    "MPL-2.0": (_MOZILLA, "https://mozilla.org/MPL/2.0/."),
    "Unlicense": (_UNLICENSE, _UNLICENSE_DEDICATION),
}
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "MIT-0": "the MIT No Attribution License",
    "0BSD": "the BSD Zero Clause License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "Unlicense": "the Unlicense",
    "CC0-1.0": "CC0 1.0",
}
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")


def _generate_gnu_templates(
    base_id: str, name: str, version: str
) -> Iterator[tuple[str, str]]:
    notice = _GNU_NOTICE.format(name=name, version=version)
    yield f"{base_id}-or-later", notice
    yield f"{base_id}-or-later", notice + _GNU_DISCLAIMER.format(name=name)
    acronym = base_id.partition("-")[0]
    aliases = (name, acronym, f"GNU {acronym}")
    lines = [f"Licensed under the {alias}, version {version}" for alias in aliases]
    for line in (*lines, f"SPDX-License-Identifier: {base_id}"):
        yield f"{base_id}-only", line
        yield f"{base_id}-only", f"{line} only"
        yield f"{base_id}-or-later", f"{line} or later"


def _templates() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, (grant, remainder) in _FULL_LICENSE_TEXTS.items():
        yield license_id, grant
        yield license_id, grant + remainder
    for base_id, (name, version) in _GNU_LICENSES.items():
        yield from _generate_gnu_templates(base_id, name, version)
    names = dict(_LICENSE_NAMES)
    for terms in _CC_LICENSES:
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in _CC_VERSIONS:
            names[f"CC-{terms}-{version}"] = f"CC {terms} {version}"
            yield f"CC-{terms}-{version}", f"Creative Commons {expanded_terms} {version}"
    for license_id, name in names.items():
        yield license_id, f"Licensed under {name}"
        yield license_id, f"SPDX-License-Identifier: {license_id}"


TEMPLATES = tuple(_templates())
