"""License text templates used by the license scan."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and its label.

    A match must cover at least a ``min_score`` fraction of the text, and may contain insertions or deletions of up to
    ``drift`` words. The defaults require an exact word match.
    """

    label: str
    text: str
    min_score: float = 1.0
    drift: int = 0


def make_notice_template(label: str, text: str) -> LicenseTemplate:
    """Create a fuzzy-match template for a longer notice, allowing for filled-in names and some changed words."""
    return LicenseTemplate(label, text, min_score=0.6, drift=8)


# The names of the most common licenses.
COMMON_LICENSE_NAMES = (
    LicenseTemplate("gpl", "gnu general public license"),
    LicenseTemplate("apache", "apache license"),
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("mit", "mit license"),
)

# Other license names and short rights statements.
OTHER_LICENSE_NAMES = (
    LicenseTemplate("agpl", "gnu affero general public license"),
    LicenseTemplate("lgpl", "gnu lesser general public license"),
    LicenseTemplate("mpl", "mozilla public license"),
    LicenseTemplate("epl", "eclipse public license"),
    LicenseTemplate("bsd", "bsd license"),
    LicenseTemplate("cc-by", "creative commons attribution"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
    LicenseTemplate("cc-by-nd", "cc by nd"),
    LicenseTemplate("cc-by-sa", "cc by sa"),
    LicenseTemplate("cc0", "cc0 1.0"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# The standard notices that these licenses ask authors to put in their files.
LICENSE_NOTICES = (
    make_notice_template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    make_notice_template(
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    make_notice_template(
        "gnu",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    make_notice_template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
    ),
    make_notice_template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    make_notice_template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    ),
    make_notice_template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

LICENSE_TEMPLATES = COMMON_LICENSE_NAMES + OTHER_LICENSE_NAMES + LICENSE_NOTICES
