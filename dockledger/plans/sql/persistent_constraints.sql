-- uses: constraint_history
SELECT row_number() OVER (ORDER BY constrained_share DESC, snapshots DESC, station_name)::INTEGER
           AS list_position, *
FROM constraint_history
QUALIFY list_position <= 20
