-- each source summed up per customer, then joined to the list of all ids
with s as (
    select user_id, session_id, max_by(session_start, ingested_at) session_start, max_by(lower(trim(channel, E' \t\n\r')), ingested_at) channel
    from app_sessions where user_id is not null group by user_id, session_id
), a as (
    select user_id id, arg_min(channel, (session_start, session_id)) channel, count(*) sessions, max(session_start) last_at from s group by user_id
), p as (
    select user_id id, count(*) purchases, sum(amount) revenue, max(paid_at) last_at
    from (select distinct on (payment_id) * from payments where lower(trim(status, E' \t\n\r')) = 'succeeded' and amount is not null) group by user_id
), r as (
    select receipt_id, min(card_id) card_id, min(bought_at) bought_at, coalesce(sum(quantity * unit_price), 0) total
    from (select distinct on (receipt_id, line_no) * from basket_lines) l
    left join (select upper(trim(item_code, E' \t\n\r')) code, unit_price from price_list) i on i.code = upper(trim(l.item_code, E' \t\n\r'))
    group by receipt_id
), b as (
    select customer_id id, count(*) receipts, sum(total) store_spend, max(bought_at) last_at from r join loyalty_cards using (card_id) group by customer_id
), c as (
    select customer_id id, count(*) cards from loyalty_cards group by customer_id
), ids as (
    select user_id id from app_sessions union select user_id from payments union select customer_id from loyalty_cards union select user_id from member_profiles
)
select ids.id customer_id, channel, coalesce(sessions, 0) sessions, coalesce(purchases, 0) purchases, coalesce(revenue, 0)::decimal(18,2) revenue,
       coalesce(cards, 0) cards, coalesce(receipts, 0) receipts, coalesce(store_spend, 0)::decimal(18,2) store_spend,
       ids.id in (select user_id from member_profiles) club_member, greatest(a.last_at, p.last_at, b.last_at) last_active_at
from ids left join a on a.id = ids.id left join p on p.id = ids.id left join b on b.id = ids.id left join c on c.id = ids.id
where ids.id is not null
