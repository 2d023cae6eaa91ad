"""Reference SQL for the graph analyses. Community detection is omitted because it has no unique correct result."""

from tillhouse.functions.sql import date_key, day

_MOVES_CTE = f"""moves AS (
    SELECT transfer_id, from_wallet_id AS sender, to_wallet_id AS receiver, {day("date_id")} AS day
    FROM fact_transfer WHERE transfer_type = 'p2p' AND status = 'completed' AND from_wallet_id <> to_wallet_id
), wallets AS (SELECT sender AS wallet_id FROM moves UNION SELECT receiver FROM moves)"""

WALLET_NETWORKS_SQL = f"""
WITH RECURSIVE {_MOVES_CTE}, links AS (
    SELECT sender AS wallet_id, receiver AS neighbour FROM moves UNION SELECT receiver, sender FROM moves
), labels (wallet_id, network_id) USING KEY (wallet_id) AS (
    SELECT wallet_id, wallet_id FROM wallets
    UNION ALL
    SELECT neighbour, min(labels.network_id)
    FROM labels JOIN links USING (wallet_id) JOIN recurring.labels known ON known.wallet_id = neighbour
    WHERE labels.network_id < known.network_id GROUP BY neighbour
), networks AS (
    SELECT network_id, count(DISTINCT wallet_id) AS wallets, count(transfer_id) AS transfers
    FROM labels LEFT JOIN moves ON sender = wallet_id GROUP BY network_id
)
FROM labels JOIN networks USING (network_id)
"""

WALLET_FLOW_RANK_SQL = f"""
WITH RECURSIVE {_MOVES_CTE}, shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY sender) AS share FROM moves),
ranks (step, wallet_id, score) AS (
    SELECT 0, wallet_id, 1 / count(*) OVER () FROM wallets
    UNION ALL
    SELECT step + 1, wallet_id,
           (0.15 + 0.85 * sum(if(wallet_id IN (SELECT sender FROM moves), 0, score)) OVER ()) / count(*) OVER ()
           + 0.85 * coalesce(received, 0)
    FROM ranks LEFT JOIN (
        SELECT receiver AS wallet_id, sum(score * share) AS received
        FROM ranks JOIN shares ON sender = wallet_id GROUP BY receiver
    ) USING (wallet_id)
    WHERE step < 20
)
SELECT wallet_id, score FROM ranks WHERE step = 20
"""

TRACE_FROZEN_FUNDS_SQL = f"""
WITH RECURSIVE {_MOVES_CTE}, frozen AS (SELECT wallet_id FROM dim_wallet WHERE wallet_status = 'frozen'),
trails (transfer_id, receiver, day, hops) USING KEY (transfer_id) AS (
    SELECT transfer_id, receiver, day, 1 FROM moves WHERE sender IN (FROM frozen)
    UNION ALL
    SELECT DISTINCT m.transfer_id, m.receiver, m.day, hops + 1
    FROM trails t JOIN moves m ON m.sender = t.receiver AND m.day - t.day BETWEEN 0 AND 7
    WHERE m.transfer_id NOT IN (SELECT transfer_id FROM recurring.trails)
)
SELECT receiver AS wallet_id, {date_key("min(day)")} AS first_date_id, min(hops) AS min_hops
FROM trails WHERE receiver NOT IN (FROM frozen) GROUP BY receiver
"""

TRANSFER_ROUND_TRIPS_SQL = f"""
WITH {_MOVES_CTE}, trips AS (
    SELECT least([x.sender, y.sender, z.sender], [y.sender, z.sender, x.sender],
                 [z.sender, x.sender, y.sender]) AS ring,
           list_sort([x.transfer_id, y.transfer_id, z.transfer_id]) AS transfers, x.day
    FROM moves x JOIN moves y ON y.sender = x.receiver AND y.day >= x.day
    JOIN moves z ON z.sender = y.receiver AND z.receiver = x.sender AND z.day BETWEEN y.day AND x.day + 7
)
SELECT ring[1] AS wallet_a, ring[2] AS wallet_b, ring[3] AS wallet_c, count(DISTINCT transfers) AS round_trips,
       {date_key("min(day)")} AS first_date_id
FROM trips GROUP BY ring
"""
