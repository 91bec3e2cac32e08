SELECT line_id, gprs + gprsroam AS data, sms + smsroam AS sms FROM wl_lines
