"""Templates for the license scanner, using the standard wording recommended by each license's publisher.

Braces mark key phrases, which must match word for word. The rest of a notice may vary.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    name: str
    label: str
    text: str


# Short mentions that flag a document for review regardless of context.
MENTION_TEMPLATES = (
    LicenseTemplate("cc-by mention", "cc-by", "{CC BY}"),
    LicenseTemplate("gpl mention", "gpl", "{General Public License}"),
    LicenseTemplate("reservation", "reserved", "{All rights reserved}"),
)

NAME_TEMPLATES = (
    LicenseTemplate("mit name", "mit", "{MIT License}"),
    LicenseTemplate("mit tag", "mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("apache name", "apache-2.0", "{Apache License, Version 2.0}"),
    LicenseTemplate("apache short name", "apache-2.0", "{Apache License 2.0}"),
    LicenseTemplate(
        "apache tag", "apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"
    ),
    LicenseTemplate("gpl 2 name", "gpl-2.0", "{GNU General Public License, version 2}"),
    LicenseTemplate("gpl 2 tag", "gpl-2.0", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate("gpl 3 name", "gpl-3.0", "{GNU General Public License, version 3}"),
    LicenseTemplate("gpl 3 tag", "gpl-3.0", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate("lgpl name", "lgpl", "{Lesser General Public License}"),
    LicenseTemplate("agpl name", "agpl", "{Affero General Public License}"),
    LicenseTemplate("mpl name", "mpl", "{Mozilla Public License}"),
    LicenseTemplate("cc-by name", "cc-by", "{Creative Commons Attribution}"),
    LicenseTemplate("cc-by-sa code", "cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate(
        "cc-by-sa name", "cc-by-sa", "{Creative Commons Attribution-ShareAlike}"
    ),
    LicenseTemplate("cc-by-nc code", "cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate(
        "cc-by-nc name", "cc-by-nc", "{Creative Commons Attribution-NonCommercial}"
    ),
    LicenseTemplate("cc-by-nd code", "cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate(
        "cc-by-nd name", "cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"
    ),
    LicenseTemplate("cc0 name", "cc0", "{CC0 1.0}"),
)

NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit notice",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    *(
        LicenseTemplate(
            f"gpl {version} notice",
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "{GNU General Public License} as published by the Free Software Foundation, either "
            f"{{version {version}}} of the License, or (at your option) any later version.",
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
)

TEMPLATES = MENTION_TEMPLATES + NAME_TEMPLATES + NOTICE_TEMPLATES
