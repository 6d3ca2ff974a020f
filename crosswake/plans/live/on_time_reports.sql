SELECT * FROM position_reports WHERE epoch_us(received_at) - epoch_us(reported_at) BETWEEN 0 AND 600e6
