"""Names, notices and passages of common public licences, in their official wording."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies a licence.

    With ``key_phrases``, a passage may match approximately but must contain every phrase. Without
    them, the exact word sequence must match. ``cites`` lists the labels of other licences that the
    text only references; matches for those licences within the passage are ignored.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    cites: tuple[str, ...] = ()


FAMILY_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

OTHER_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    *(
        LicenseTemplate(tag.lower(), f"SPDX-License-Identifier: {tag}")
        for tag in (
            "AGPL",
            "Artistic",
            "EPL",
            "GFDL",
            "ISC",
            "LGPL",
            "MPL",
            "Unlicense",
            "Zlib",
        )
    ),
    LicenseTemplate("lgpl", "GNU Library General Public License"),
    LicenseTemplate("artistic", "Artistic License 2.0"),
)

NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        ("is granted to anyone", "redistribute it freely"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            "you can redistribute it and/or modify it under the terms of the GNU General Public "
            f"License as published by the Free Software Foundation, either version {version} of "
            "the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "artistic",
        "The intent of this document is to state the conditions under which a Package may be "
        "copied, such that the Copyright Holder maintains some semblance of artistic control over "
        "the development of the package",
        ("artistic control", "Copyright Holder"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied",
        ("agreed to in writing", "warranties or conditions"),
    ),
)

# Passages that distinguish the full text of a licence from related licences and other versions.
PASSAGES = (
    LicenseTemplate(
        "gpl-2.0",
        "This General Public License applies to most of the Free Software Foundation's software "
        "and to any other program whose authors commit to using it. (Some other Free Software "
        "Foundation software is covered by the GNU Lesser General Public License instead.) You can "
        "apply it to your programs, too.",
        ("applies to most of", "commit to using it"),
        cites=("lgpl",),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "Use with the GNU Affero General Public License. Notwithstanding any other provision of "
        "this License, you have permission to link or combine any covered work with a work "
        "licensed under version 3 of the GNU Affero General Public License into a single combined "
        "work, and to convey the resulting work. The terms of this License will continue to apply "
        "to the part which is the covered work, but the special requirements of the GNU Affero "
        "General Public License, section 13, concerning interaction through a network will apply "
        "to the combination as such.",
        ("version 3 of the GNU Affero", "interaction through a network"),
        cites=("agpl",),
    ),
    LicenseTemplate(
        "gpl",
        "If your program is a subroutine library, you may consider it more useful to permit "
        "linking proprietary applications with the library. If this is what you want to do, use "
        "the GNU Lesser General Public License instead of this License.",
        ("subroutine library", "instead of this License"),
        cites=("lgpl",),
    ),
    LicenseTemplate(
        "agpl-3.0",
        "The GNU Affero General Public License is a free, copyleft license for software and other "
        "kinds of works, specifically designed to ensure cooperation with the community in the "
        "case of network server software.",
        ("Affero", "network server software"),
    ),
    LicenseTemplate(
        "lgpl-2.0",
        "This license, the Library General Public License, applies to some specially designated "
        "Free Software Foundation software, and to any other libraries whose authors decide to use "
        "it. You can use it for your libraries, too.",
        ("Library General Public License", "specially designated"),
    ),
    LicenseTemplate(
        "lgpl-2.1",
        "This license, the Lesser General Public License, applies to some specially designated "
        "software packages--typically libraries--of the Free Software Foundation and other authors "
        "who decide to use it.",
        ("Lesser General Public License", "specially designated"),
    ),
    LicenseTemplate(
        "lgpl-3.0",
        "This version of the GNU Lesser General Public License incorporates the terms and "
        "conditions of version 3 of the GNU General Public License, supplemented by the additional "
        "permissions listed below.",
        ("Lesser General Public License", "version 3"),
    ),
    LicenseTemplate(
        "gfdl",
        "The purpose of this License is to make a manual, textbook, or other functional and useful "
        'document "free" in the sense of freedom: to assure everyone the effective freedom to copy '
        "and redistribute it, with or without modifying it, either commercially or noncommercially",
        ("manual, textbook", "freedom to copy and redistribute"),
    ),
    LicenseTemplate(
        "mpl-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        '"License"); you may not use this file except in compliance with the License.',
        ("Mozilla Public License Version 1.1",),
    ),
    LicenseTemplate(
        "mpl-2.0",
        '"Secondary License" means either the GNU General Public License, Version 2.0, the GNU '
        "Lesser General Public License, Version 2.1, the GNU Affero General Public License, "
        "Version 3.0, or any later versions of those licenses.",
        ("Secondary License means", "Affero"),
        cites=("gpl-2.0", "lgpl", "agpl"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to "
        "You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright "
        "license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
        "sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
        ("irrevocable copyright license", "Source or Object form"),
    ),
    LicenseTemplate(
        "cc0",
        "To the greatest extent permitted by, but not in contravention of, applicable law, "
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, "
        "abandons, and surrenders all of Affirmer's Copyright and Related Rights",
        ("Affirmer hereby", "unconditionally waives"),
    ),
)

NAMES = FAMILY_NAMES + OTHER_NAMES
TEMPLATES = NAMES + NOTICES + PASSAGES
