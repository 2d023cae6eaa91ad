"""Default templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice's label, its text, and the key phrases that a match must contain verbatim.

    If there are no key phrases, the entire wording must match exactly.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Unversioned licence family names.
MENTIONS = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)


def _gnu_notice(label: str, name: str, version: str) -> Template:
    wording = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License"
    )
    return Template(label, wording, (name, f"version {version} of"))


# Standard notices, permission grants and common short forms of widely used licences.
NOTICES = (
    _gnu_notice("agpl-3.0", "GNU Affero General Public License", "3"),
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        ("required by applicable law", "without warranties or conditions"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
        ("endorse or promote", "prior written permission"),
    ),
    Template(
        "bsl-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license",
        (
            "permission is hereby granted",
            "person or organization",
            "accompanying documentation",
        ),
    ),
    Template("cc-by-4.0", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0-1.0", "CC0 1.0"),
    Template(
        "epl-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    _gnu_notice("gpl-2.0", "GNU General Public License", "2"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    _gnu_notice("gpl-3.0", "GNU General Public License", "3"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    _gnu_notice("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_notice("lgpl-3.0", "GNU Lesser General Public License", "3"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
        ("permission is granted to anyone", "redistribute it freely"),
    ),
)

TEMPLATES = MENTIONS + NOTICES
