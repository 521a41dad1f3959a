-- The number of non-empty pieces in a raw finding's targets.
coalesce(len([piece FOR piece IN string_split(affected_targets, ';') IF trim(piece, ' ') <> '']), 0)
