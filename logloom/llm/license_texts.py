"""Names and standard notices of common public licenses, keyed by label. Matching ignores case and punctuation."""

from __future__ import annotations

LICENSE_NAMES = {
    "agpl": ["Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "all-rights-reserved": ["All rights reserved"],
    "apache": ["Apache License", "SPDX-License-Identifier: Apache"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause"],
    "cc-by": [
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 3.0",
        "Creative Commons Attribution 4.0",
    ],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0", "Creative Commons Zero"],
    "epl": ["Eclipse Public License", "SPDX-License-Identifier: EPL"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": ["General Public License", "SPDX-License-Identifier: GPL"],
    "isc": ["ISC License", "SPDX-License-Identifier: ISC"],
    "lgpl": ["Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": ["MIT License", "SPDX-License-Identifier: MIT"],
    "mpl": ["Mozilla Public License", "SPDX-License-Identifier: MPL"],
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {name} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You
    should have received a copy of the GNU {name} along with this program."""

LICENSE_NOTICES = {
    "agpl": [_GNU_NOTICE.format(name="Affero General Public License")],
    "apache": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License."""
    ],
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior
        written permission."""
    ],
    "gpl": [_GNU_NOTICE.format(name="General Public License")],
    "isc": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""
    ],
    "lgpl": [_GNU_NOTICE.format(name="Lesser General Public License")],
    "mit": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
        above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE."""
    ],
    "mpl": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    ],
    "unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means."""
    ],
}
