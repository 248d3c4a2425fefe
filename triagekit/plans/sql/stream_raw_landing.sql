SELECT DISTINCT sequence_no, partition_key, arrived_at, arrived_at::DATE AS arrival_date, payload FROM ticket_stream
