-- The start of a parcel number in each county of the operating area.
SELECT * FROM (VALUES
    ('42-003-', 'PA', 'Allegheny'), ('42-035-', 'PA', 'Clinton'), ('42-051-', 'PA', 'Fayette'),
    ('42-059-', 'PA', 'Greene'), ('42-081-', 'PA', 'Lycoming'), ('42-113-', 'PA', 'Sullivan'),
    ('42-125-', 'PA', 'Washington'), ('42-129-', 'PA', 'Westmoreland'),
    ('54-017-', 'WV', 'Doddridge'), ('54-033-', 'WV', 'Harrison'), ('54-049-', 'WV', 'Marion'),
    ('54-051-', 'WV', 'Marshall'), ('54-061-', 'WV', 'Monongalia'), ('54-095-', 'WV', 'Tyler'),
    ('54-103-', 'WV', 'Wetzel'),
    ('39-013-', 'OH', 'Belmont'), ('39-111', 'OH', 'Monroe')
) AS codes (prefix, state, county)
