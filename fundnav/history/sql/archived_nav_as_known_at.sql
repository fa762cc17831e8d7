-- An archive of the same extracts gives the same NAV.
-- uses: nav_as_known_at
FROM nav_as_known_at
