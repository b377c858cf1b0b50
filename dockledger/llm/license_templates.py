"""Text templates for detecting public licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license: a short mention or a sentence from its standard notice."""

    name: str
    license: str
    text: str


# Names and standard notices of common licenses, labeled with SPDX identifiers where applicable.
LICENSE_TEMPLATES = (
    LicenseTemplate("rights_reserved", "All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate(
        "apache_mention", "Apache-2.0", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "apache_notice",
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied.",
    ),
    LicenseTemplate("mit_mention", "MIT", "under the MIT License"),
    LicenseTemplate(
        "mit_grant",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "bsd_grant",
        "BSD-family",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc_grant",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("gpl2_mention", "GPL-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl3_mention", "GPL-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl_mention", "LGPL-family", "GNU Lesser General Public License"),
    LicenseTemplate("agpl_mention", "AGPL-family", "GNU Affero General Public License"),
    LicenseTemplate(
        "gpl_notice",
        "GPL-family",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "mpl_notice",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense_notice",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0_mention", "CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate("cc_by_mention", "CC-BY-4.0", "CC BY 4.0"),
    LicenseTemplate("cc_by_name", "CC-BY-4.0", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc_by_sa_mention", "CC-BY-SA-4.0", "CC BY-SA 4.0"),
    LicenseTemplate(
        "cc_by_sa_name", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"
    ),
    LicenseTemplate("cc_by_nc_mention", "CC-BY-NC-4.0", "CC BY-NC 4.0"),
    LicenseTemplate(
        "cc_by_nc_name",
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    LicenseTemplate("cc_by_nd_mention", "CC-BY-ND-4.0", "CC BY-ND 4.0"),
    LicenseTemplate(
        "cc_by_nd_name",
        "CC-BY-ND-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ),
)
