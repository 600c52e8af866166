SELECT
    line_id,
    exported_on,
    file_name,
    fields[list_position(names, 'customer_id')] AS customer_id,
    fields[list_position(names, 'signup_date')] AS signup_date,
    fields[list_position(names, 'acquisition_channel')] AS acquisition_channel,
    fields[list_position(names, 'country')] AS country,
    fields[list_position(names, 'company_size')] AS company_size,
    fields[list_position(names, 'email')] AS email
FROM split_lines
WHERE source_name = 'customers' AND is_record
