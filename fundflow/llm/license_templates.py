"""Text templates for detecting common licenses."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice or excerpt of at least three words, with its SPDX-style id and category."""

    license: str
    category: str
    text: str


# Common notice phrases for each license and, for some, the opening of the standard license text.
_LICENSE_NOTICES = {
    ("MIT", "permissive"): [
        "under the MIT License",
        "MIT License Copyright",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    ],
    ("Apache-2.0", "permissive"): [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    ("BSD", "permissive"): [
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ],
    ("ISC", "permissive"): [
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted""",
    ],
    ("BSL-1.0", "permissive"): [
        "Boost Software License",
        "SPDX-License-Identifier: BSL-1.0",
    ],
    ("CC0-1.0", "public_domain"): ["CC0 1.0"],
    ("Unlicense", "public_domain"): [
        "This is free and unencumbered software released into the public domain",
        "SPDX-License-Identifier: Unlicense",
    ],
    ("GPL", "copyleft"): [
        """you can redistribute it and/or modify it under the terms of the GNU General Public License as published
        by the Free Software Foundation""",
    ],
    ("LGPL", "copyleft"): [
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
    ],
    ("AGPL-3.0", "copyleft"): [
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    ("MPL-2.0", "copyleft"): [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    ("EPL", "copyleft"): ["Eclipse Public License", "SPDX-License-Identifier: EPL"],
    ("BUSL-1.1", "restricted"): [
        "Business Source License 1.1",
        "SPDX-License-Identifier: BUSL-1.1",
    ],
    ("Proprietary", "restricted"): ["All rights reserved"],
}

# GPL notice phrases, parameterized by version.
_GPL_NOTICES = (
    "GNU General Public License, version {}",
    "GNU General Public License v{}",
    "GNU GPL v{}",
    "under the GPLv{}",
    "SPDX-License-Identifier: GPL-{}.0",
)

# The six Creative Commons licenses as code -> (name, category), followed by their versions.
_CC_LICENSES = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_templates() -> Iterator[LicenseTemplate]:
    for license, texts in _LICENSE_NOTICES.items():
        yield from (LicenseTemplate(*license, text) for text in texts)
    for version, notice in product((2, 3), _GPL_NOTICES):
        yield LicenseTemplate(f"GPL-{version}.0", "copyleft", notice.format(version))
    for (code, (name, category)), version in product(
        _CC_LICENSES.items(), _CC_VERSIONS
    ):
        official_name = (
            name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
        )
        for prefix in (
            f"CC {code}",
            f"Creative Commons {official_name}",
            f"licenses/{code}/",
        ):
            yield LicenseTemplate(
                f"CC-{code}-{version}", category, f"{prefix} {version}"
            )


TEMPLATES = tuple(_generate_templates())
