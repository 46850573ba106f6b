"""Parse and monitor the device feed of `key,value` text lines."""
