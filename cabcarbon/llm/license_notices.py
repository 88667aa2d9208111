"""Standard notice templates for detecting well-known public licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice text to match and the license it identifies."""

    name: str
    license: str
    text: str


# Short notices and standard headers of public licenses, labeled with their SPDX identifiers.
LICENSE_TEMPLATES = (
    Template(
        "apache-statement",
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0",
    ),
    Template(
        "apache-header",
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License.",
    ),
    Template(
        "bsd-grant",
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template("cc-by-statement", "CC-BY-4.0", "Licensed under CC BY 4.0"),
    Template(
        "cc-by-title", "CC-BY-4.0", "Creative Commons Attribution 4.0 International"
    ),
    Template("cc-by-nc-statement", "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    Template(
        "cc-by-nc-title",
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    Template("cc-by-sa-statement", "CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    Template(
        "cc-by-sa-title",
        "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    Template("gpl-2-statement", "GPL-2.0", "GNU General Public License, version 2"),
    Template("gpl-3-statement", "GPL-3.0", "GNU General Public License, version 3"),
    Template(
        "gpl-header",
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc-grant",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template("mit-statement", "MIT", "under the MIT License"),
    Template(
        "mit-grant",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl-header",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "rights-reserved", "LicenseRef-All-Rights-Reserved", "All rights reserved"
    ),
    Template(
        "unlicense-grant",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
