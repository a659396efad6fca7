SELECT line_no, batch_no, reason_code FROM order_verdicts
