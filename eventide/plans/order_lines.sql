SELECT seq, value FROM order_lines
