SELECT domain_name, key_type, key_value, field_name, field_value FROM eav_store
