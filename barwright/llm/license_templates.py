"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a license ``label``.

    A match may substitute, insert or delete up to ``edit_percent`` of its words.
    """

    label: str
    text: str
    edit_percent: int = 0


# Names of the three most common licenses.
BASE_PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Names and abbreviations of other public licenses.
OTHER_PHRASES = (
    Template("agpl", "affero general public license"),
    Template("bsd", "bsd license"),
    Template("cc-by", "cc by 3.0"),
    Template("cc-by", "cc by 4.0"),
    Template("cc-by-nc", "cc by-nc"),
    Template("cc-by-nc", "creative commons attribution-noncommercial"),
    Template("cc-by-nd", "cc by-nd"),
    Template("cc-by-sa", "cc by-sa"),
    Template("cc-by-sa", "creative commons attribution-sharealike"),
    Template("cc0", "cc0 1.0"),
    Template("epl", "eclipse public license"),
    Template("lgpl", "lesser general public license"),
    Template("mpl", "mozilla public license"),
)

# Opening sentences of public license notices, which identify a license even when it is not named.
_NOTICE_OPENINGS = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib": "This software is provided as-is, without any express or implied warranty. In no event will the authors "
    "be held liable for any damages arising from the use of this software",
}
NOTICES = tuple(
    Template(label, text, edit_percent=20) for label, text in _NOTICE_OPENINGS.items()
)

# Space-separated identifier prefixes from the SPDX license list, keyed by label.
_SPDX_IDENTIFIERS = {
    "agpl": "AGPL",
    "apache": "Apache",
    "bsd": "BSD 0BSD",
    "cc-by": "CC-BY-2 CC-BY-3 CC-BY-4",
    "cc0": "CC0",
    "epl": "EPL",
    "gpl": "GPL",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl": "MPL",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}
SPDX_TAGS = tuple(
    Template(label, f"SPDX-License-Identifier: {prefix}")
    for label, prefixes in _SPDX_IDENTIFIERS.items()
    for prefix in prefixes.split()
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES + SPDX_TAGS
