"""Notice templates for common public licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice and the key phrases that a match must contain verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Licence names mapped to their labels. Any occurrence in a text counts as a mention.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# GNU and Creative Commons licence variants, keyed by label.
_GNU_LICENSES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _build_one_line_template(label: str, name: str) -> LicenseTemplate:
    return LicenseTemplate(label, f"Licensed under the {name}", (name,))


def _build_gnu_template(label: str, name: str) -> LicenseTemplate:
    text = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation"
    )
    return LicenseTemplate(label, text, (name,))


# Each licence's standard header or grant, and the one-line notices that name it.
LICENSE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("apache license",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("with or without fee is hereby granted",),
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        ("mozilla public license",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    *(_build_gnu_template(label, name) for label, name in _GNU_LICENSES.items()),
    _build_one_line_template("mit", "MIT License"),
    _build_one_line_template("apache", "Apache License"),
    _build_one_line_template("bsd", "BSD License"),
    _build_one_line_template("isc", "ISC License"),
    _build_one_line_template("mpl", "Mozilla Public License"),
    _build_one_line_template("epl", "Eclipse Public License"),
    _build_one_line_template("cc0", "CC0 1.0"),
    *(_build_one_line_template(label, name) for label, name in _GNU_LICENSES.items()),
    *(_build_one_line_template(cc, f"{cc} 4.0") for cc in _CREATIVE_COMMONS_LICENSES),
    *(
        _build_one_line_template(cc, f"Creative Commons {name} 4.0")
        for cc, name in _CREATIVE_COMMONS_LICENSES.items()
    ),
)
