"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text to detect. A span matches if it has at least a ``min_score`` fraction of the words, in order."""

    name: str
    label: str
    text: str
    min_score: float = 1.0


def _phrase_template(text: str, label: str) -> LicenseTemplate:
    return LicenseTemplate(text, label, text)


def _paragraph_template(label: str, section: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(f"{label} {section}", label, text, min_score=0.8)


def _notice_template(label: str, text: str) -> LicenseTemplate:
    return _paragraph_template(label, "notice", text)


# Phrases whose occurrences are counted in every scan.
BASE_PHRASES = (
    _phrase_template("cc by", "cc-by"),
    _phrase_template("general public license", "gpl"),
    _phrase_template("all rights reserved", "reserved"),
)

# Names used to refer to other common licenses.
LICENSE_NAMES = (
    _phrase_template("cc by nc", "cc-by-nc"),
    _phrase_template("cc by nd", "cc-by-nd"),
    _phrase_template("cc by sa", "cc-by-sa"),
    _phrase_template("creative commons attribution", "cc-by"),
    _phrase_template("cc0 1.0", "cc0"),
    _phrase_template("affero general public license", "agpl"),
    _phrase_template("lesser general public license", "lgpl"),
    _phrase_template("gnu free documentation license", "gfdl"),
    _phrase_template("apache license", "apache"),
    _phrase_template("bsd license", "bsd"),
    _phrase_template("mit license", "mit"),
    _phrase_template("mozilla public license", "mpl"),
)

# Opening sentences of the standard license notices, as officially published. Authors often make minor edits to them.
NOTICES = (
    _notice_template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    _notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    _notice_template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    _notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    _notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    _notice_template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file",
    ),
    _notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Remaining paragraphs of those notices. Each is a separate template, since documents often include only some of them.
NOTICE_BODIES = (
    _paragraph_template(
        "apache",
        "copy",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    _paragraph_template(
        "apache",
        "warranty",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    _paragraph_template(
        "bsd",
        "source condition",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    _paragraph_template(
        "bsd",
        "binary condition",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    _paragraph_template(
        "bsd",
        "advertising condition",
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by",
    ),
    _paragraph_template(
        "bsd",
        "endorsement condition",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    _paragraph_template(
        "bsd",
        "warranty",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
        "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
        "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
        "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
        "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
        "POSSIBILITY OF SUCH DAMAGE.",
    ),
    _paragraph_template(
        "gpl",
        "version",
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
    ),
    _paragraph_template(
        "gpl",
        "warranty",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ),
    _paragraph_template(
        "gpl",
        "copy",
        "You should have received a copy of the GNU General Public License along with this program. If not, see "
        "<https://www.gnu.org/licenses/>.",
    ),
    _paragraph_template(
        "isc",
        "condition",
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    _paragraph_template(
        "isc",
        "warranty",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
        "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
        "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    _paragraph_template(
        "mit",
        "rights",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
        "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions",
    ),
    _paragraph_template(
        "mit",
        "condition",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    _paragraph_template(
        "mit",
        "warranty",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
        "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN "
        "AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE "
        "OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    _paragraph_template(
        "mpl", "copy", "You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    _paragraph_template(
        "mpl",
        "secondary licenses",
        'This Source Code Form is "Incompatible With Secondary Licenses", as defined by the Mozilla Public License, '
        "v. 2.0.",
    ),
    _paragraph_template(
        "unlicense",
        "rights",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    _paragraph_template(
        "unlicense",
        "dedication",
        "In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all "
        "copyright interest in the software to the public domain. We make this dedication for the benefit of the "
        "public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt "
        "act of relinquishment in perpetuity of all present and future rights to this software under copyright law.",
    ),
    _paragraph_template(
        "unlicense",
        "warranty",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
        "EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ),
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + NOTICES + NOTICE_BODIES
