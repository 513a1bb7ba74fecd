-- One row per element of a sound payload.
-- uses: payload_arrays
SELECT * EXCLUDE (elements), (generate_subscripts(elements, 1) - 1)::INT AS row_pos, unnest(elements) AS element
FROM payload_arrays
